"""Readers and writers for rolling event files in three export formats.

``parquet``
    Rows of ``event_name`` and ``event_data`` (the XML document).
``lines``
    Text with one document per line.
``xml``
    Multiple documents, each spanning any number of lines, with an optional root element. Each file is read whole by a
    single task, which suits files that roll over at a few tens of megabytes.

A file's server is identified by its partition directory, such as ``server_id=7``. An ``xml`` file may instead contain
per-server *sections*, which avoids one small file per server in a large fleet. Each section starts with a header line
such as ``<?server BOUNDARY 7?>`` and is parsed as a separate file. The boundary is constant within a file: 32
hexadecimal digits that do not occur in any of its documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions.basics import let
from stallwatch.functions.clock import from_micros
from stallwatch.operators.documents import (
    parse_document,
    has_embedded_document_start,
    render_document,
    split_documents,
)
from stallwatch.operators.joins import union_by_name
from stallwatch.operators.layout import create_literal_df
from stallwatch.operators.ranking import partition_row_index
from stallwatch.operators.shred import decode
from stallwatch.sources.files import GLOB_CHARACTER, is_file
from stallwatch.sources.tables import Table

FORMATS = ("parquet", "lines", "xml")
CAPTURE_FILES = f"{schemas.CAPTURE_FILE_PREFIX}*"

# A file in the ``xml`` format rolls over after this many documents, about 20 MB.
ROLLOVER_DOCUMENTS = 15_000

_FILE_LISTING_SCHEMA = "path string, bytes bigint, modified timestamp"

_SECTION_OPENING = "<?server {} "
_BOUNDARY_DIGITS = 32


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown event file format {file_format!r}; expected one of {', '.join(FORMATS)}."
        )


def _join_sections(records: DataFrame) -> DataFrame:
    """Group ``event_data`` into sections, each with a header line. A new section also starts at each file rollover.

    A section holds one server's records from one partition, so a high-volume server is spread across many tasks.
    """
    xml = F.col("event_data")
    window = Window.partitionBy("server_id", "_partition").orderBy("server_id")
    numbered = records.withColumn("_partition", F.spark_partition_id()).withColumn(
        "_nth", F.row_number().over(window)
    )
    numbered = numbered.withColumn("_place", partition_row_index())
    needs_header = (F.col("_nth") == 1) | (F.col("_place") % ROLLOVER_DOCUMENTS == 0)
    header = (
        F.lit(_SECTION_OPENING.format(uuid.uuid4().hex)),
        F.col("server_id").cast("string"),
        F.lit("?>\n"),
    )
    return numbered.select(
        F.when(needs_header, F.concat_ws("", *header, xml))
        .otherwise(xml)
        .alias("event_data")
    )


def _split_sections(files: DataFrame) -> DataFrame:
    """Split whole files into one row per section, with its ``server_id``. A missing section header fails the job."""
    text = F.col("event_data")
    section = F.col("_section")
    prefix = F.substring(text, 1, len(_SECTION_OPENING.format("")) + _BOUNDARY_DIGITS)
    is_sectioned = prefix.rlike(
        _SECTION_OPENING.replace("?", r"\?").format(
            f"[0-9a-fA-F]{{{_BOUNDARY_DIGITS}}}"
        )
    )
    error_msg = F.format_string(
        "Expected %s in sections or in a subfolder named server_id=<number>.",
        "file_name",
    )
    sections = F.when(
        is_sectioned, F.split(text, F.concat(F.lit(r"\Q"), prefix))
    ).otherwise(F.raise_error(error_msg))
    exploded = (
        files.filter(text != "")
        .withColumn("_section", F.explode(sections))
        .filter(section != "")
    )
    server_id = F.nullif(F.substring_index(section, "?>", 1), F.lit("")).cast("bigint")
    return exploded.withColumns(
        {
            "server_id": server_id,
            "event_data": F.substr(section, F.instr(section, "?>") + 2),
        }
    )


def _scan(
    reader: DataFrameReader,
    paths: Sequence[str],
    file_format: str,
    is_sectioned: bool = False,
) -> DataFrame:
    """Read one row per document, with its ``event_data`` and its source file's name and modification time."""
    _validate_format(file_format)
    if file_format == "parquet":
        df = reader.schema("event_name string, event_data string").parquet(*paths)
    else:
        df = reader.schema("event_data string").text(
            list(paths), wholetext=file_format == "xml"
        )
    written_at = from_micros(F.unix_micros("_metadata.file_modification_time"))
    df = df.withColumns(
        {"file_name": F.col("_metadata.file_name"), "written_at": written_at}
    )
    if file_format == "xml":
        df = _split_sections(df) if is_sectioned else df
        return df.withColumn("event_data", F.explode(split_documents("event_data")))
    return df.filter(F.col("event_data") != "") if file_format == "lines" else df


def read_event_files(
    spark: SparkSession,
    folder: str,
    pattern: str = CAPTURE_FILES,
    file_format: str = "parquet",
) -> DataFrame:
    """Parse the files whose names match ``pattern`` into one typed row per document; no other files are opened.

    A malformed document gets a ``reason`` and does not affect other documents, even if it is truncated.
    """
    events = decode(
        _scan(spark.read.option("pathGlobFilter", pattern), [folder], file_format)
    )
    fields = ["event_time_utc", "result_code", *schemas.EVENT_FIELDS]
    return events.select("file_name", "event_name", *fields, "reason", "event_data")


class EventFolder:
    """A snapshot of a batch ingest's input files, compared with those consumed by the last completed run.

    ``folder`` holds a table of trace records or, if ``file_format`` is set, the capture's exported files, either
    sectioned or partitioned by server. An exported record's id is a hash of its server, file name and text, and its
    ``written_at`` is the file's modification time. Files are identified by path, size and modification time, which
    are tracked in a table at ``ledger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ledger: str,
        file_format: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._format = file_format
        self._ledger = Table(spark, ledger, _FILE_LISTING_SCHEMA)
        # Without recursive lookup, Spark skips files at the same level as the server partition directories.
        reader = spark.read.option("recursiveFileLookup", file_format == "xml")
        # The binaryFile source does not open files unless the content column is selected.
        files = reader.load(
            folder, "binaryFile", pathGlobFilter=CAPTURE_FILES if file_format else "*"
        )
        self._listing = files.select(
            "path", "_metadata.file_size", "_metadata.file_modification_time"
        )
        self._listing = self._listing.toDF(*self._ledger.schema.names)
        self._consumed = self._ledger.read_load(self._ledger.last())

    def new_records(self) -> DataFrame:
        """Read the trace records from new or modified files."""
        return self._records(
            self._listing.join(self._consumed, self._listing.columns, "left_anti")
        )

    def all_records(self) -> DataFrame:
        """Read the trace records from all files."""
        return self._records(self._listing)

    def has_only_grown(self) -> bool:
        """Return whether every consumed file still exists unmodified."""
        return self._consumed.join(
            self._listing, self._listing.columns, "left_anti"
        ).isEmpty()

    def mark_consumed(self, position: int = 0) -> None:
        """Commit the current file listing as consumed, along with the ``position`` that the run reached."""
        staging_path = self._ledger.draft()
        self._listing.write.parquet(staging_path)
        self._ledger.commit(staging_path, position)

    def position(self) -> int:
        """Return the position committed by the last completed run, or 0."""
        return int(self._ledger.name_of(self._ledger.last()) or 0)

    def _records(self, listing: DataFrame) -> DataFrame:
        """Read the listed files. Collects one path per file to the driver, as planning any file scan does."""
        paths = [
            GLOB_CHARACTER.sub(r"\\\g<0>", path)
            for (path,) in listing.select("path").collect()
        ]
        if not paths:
            return create_literal_df(self._spark, schemas.TRACE_RECORD_SCHEMA)
        reader = self._spark.read.options(
            **{} if is_file(self._spark, self._folder) else {"basePath": self._folder}
        )
        if self._format is None:
            return reader.schema(schemas.TRACE_RECORD_SCHEMA).parquet(*paths)
        groups = {}
        for path in paths:
            groups.setdefault(
                self._format == "xml" and "/server_id=" not in path, []
            ).append(path)
        scans = [
            _scan(reader, group, self._format, is_sectioned)
            for is_sectioned, group in sorted(groups.items())
        ]
        if any("server_id" not in scan.columns for scan in scans):
            raise ValueError(
                f"Expected the event files of {self._folder} in subfolders named server_id=<number>."
            )
        records = union_by_name(
            *(
                scan.withColumn("server_id", F.col("server_id").cast("bigint"))
                for scan in scans
            )
        )
        return records.withColumn(
            "record_id", F.xxhash64("server_id", "file_name", "event_data")
        )


def write_event_files(
    records: DataFrame,
    folder: str,
    name_prefix: str,
    file_format: str = "parquet",
    by_server: bool = False,
) -> None:
    """Export records as new files whose names start with ``name_prefix``.

    With ``by_server``, ``xml`` files are written in per-server sections, and other formats are partitioned by server.

    In the text formats, a well-formed document whose line breaks would cause an incorrect split on read is written on
    one line, with all values preserved. Any other text is written unchanged, and records with null text are dropped.
    """
    _validate_format(file_format)
    partition_cols = ["server_id"] if by_server else []
    xml = F.col("event_data")
    if file_format == "parquet":
        writer = records.select(*partition_cols, "event_name", xml).write.format(
            "parquet"
        )
    else:
        would_split = (
            xml.contains("\n") | xml.contains("\r")
            if file_format == "lines"
            else has_embedded_document_start(xml)
        )
        single_line = let(
            parse_document(xml),
            lambda document: F.when(document.isNotNull(), render_document(document)),
        )
        text = F.coalesce(F.when(would_split, single_line), xml).alias("event_data")
        documents = records.filter(xml.isNotNull()).select(*partition_cols, text)
        if by_server and file_format == "xml":
            documents = _join_sections(documents)
            partition_cols = []
        writer = documents.write.format("text")
        writer = writer.option(
            "maxRecordsPerFile", ROLLOVER_DOCUMENTS if file_format == "xml" else 0
        )
    writer.option("mapreduce.output.basename", name_prefix).partitionBy(
        partition_cols
    ).mode("append").save(folder)
