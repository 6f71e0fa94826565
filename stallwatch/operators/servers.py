"""Per-server settings, with defaults for servers missing from the servers table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions.clock import to_local_time

DEFAULT_MAIL_PROFILE = "mail_profile"

# Settings required to evaluate and route an alert.
ALERT_SETTINGS = ("server_name", "threshold", "recipients", "mail_profile")


def with_server_settings(
    df: DataFrame, servers: DataFrame, *settings: str
) -> DataFrame:
    """Add the requested settings for each row's server.

    A server missing from ``servers`` defaults to UTC, threshold 0, no recipients and a name derived from its id.
    """
    defaults = {
        "server_name": F.concat(F.lit("server "), F.col("server_id").cast("string")),
        "utc_offset_minutes": F.lit(0),
        "threshold": F.lit(0).cast("bigint"),
        "mail_profile": F.lit(DEFAULT_MAIL_PROFILE),
    }
    joined = df.join(servers.select("server_id", *settings), "server_id", "left")
    return joined.withColumns(
        {
            name: F.coalesce(name, defaults[name])
            for name in settings
            if name in defaults
        }
    )


def override_alert_settings(
    df: DataFrame,
    threshold: int | None = None,
    recipients: str | None = None,
    mail_profile: str | None = None,
) -> DataFrame:
    """Override the per-server alert settings with any arguments that are not None."""
    overrides = {
        "threshold": threshold,
        "recipients": recipients,
        "mail_profile": mail_profile,
    }
    return df.withColumns(
        {name: F.coalesce(F.lit(value), name) for name, value in overrides.items()}
    )


def with_local_time(events: DataFrame, servers: DataFrame) -> DataFrame:
    """Add ``event_time``: ``event_time_utc`` converted to local time using the server's current UTC offset."""
    return (
        with_server_settings(events, servers, "utc_offset_minutes")
        .withColumn("event_time", to_local_time("event_time_utc", "utc_offset_minutes"))
        .drop("utc_offset_minutes")
    )
