"""Input table schemas and trace constants.

All timestamps are timezone-naive. They are in UTC, except ``event_time`` and the report request timestamps,
which are in the server's local time. ``cpu_time`` and ``duration`` are in microseconds.
"""

RPC_EVENT = "rpc_completed"
BATCH_EVENT = "sql_batch_completed"

# Result codes of a completed request, and the trace's label for a timeout.
SUCCESS = 0
ERROR = 1
TIMEOUT = 2
TIMEOUT_LABEL = "Abort"

# File name prefix of the timeout capture's event files; other traces may share the same directory.
CAPTURE_FILE_PREFIX = "timeouts_queries"

# Maximum expected latency, in seconds, between capturing a timeout and writing it to a file.
DISPATCH_SECONDS = 5

METRICS = (
    "cpu_time",
    "duration",
    "physical_reads",
    "logical_reads",
    "writes",
    "row_count",
)

# Fields extracted from an event document, in addition to its timestamp.
EVENT_FIELDS = (
    *METRICS,
    "result",
    "username",
    "transaction_id",
    "sql_text",
    "session_id",
    "database_name",
    "client_hostname",
    "query_type",
    "object_name",
)

_METRIC_COLUMNS = ", ".join(f"{metric} bigint" for metric in METRICS)

COMPLETION_SCHEMA = f"""
    event_id bigint, server_id bigint, logged_at timestamp_ntz, event_name string,
    event_time_utc timestamp_ntz, result_code int, {_METRIC_COLUMNS},
    object_name string, sql_text string, username string, database_name string, client_hostname string,
    session_id int, transaction_id bigint, query_hash bigint, plan_handle string
"""

TRACE_RECORD_SCHEMA = """
    record_id bigint, server_id bigint, file_name string, written_at timestamp_ntz,
    event_name string, event_data string
"""

EVENT_COLUMNS = f"""
    {_METRIC_COLUMNS}, result string, username string, transaction_id bigint, sql_text string, session_id int,
    database_name string, client_hostname string, query_type string, object_name string
"""

HISTORY_SCHEMA = f"id bigint, server_id bigint, event_time timestamp_ntz, event_time_utc timestamp_ntz, {EVENT_COLUMNS}"

RULE_SCHEMA = "id bigint, sql_text string, username string, database_name string"

RULE_DRAFT_SCHEMA = (
    "draft_id bigint, sql_text string, username string, database_name string"
)

SERVER_SCHEMA = """
    server_id bigint, server_name string, time_zone string, utc_offset_minutes int,
    threshold int, recipients string, mail_profile string
"""

REPORT_REQUEST_SCHEMA = """
    request_id bigint, server_id bigint, called_at timestamp_ntz, start_time timestamp_ntz,
    end_time timestamp_ntz, threshold int, recipients string, mail_profile string
"""

# Event document schema for Spark's XML reader; attributes are prefixed with an underscore. Child elements are arrays
# because the reader would otherwise keep the last occurrence of a repeated element instead of the first.
EVENT_DOCUMENT_SCHEMA = """
    _name string, _timestamp string,
    data array<struct<_name: string, value: array<string>, text: array<string>>>,
    action array<struct<_name: string, value: array<string>>>
"""
