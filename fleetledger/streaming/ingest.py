"""Exactly-once streaming ingestion of upstream files and device events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetledger import schemas
from fleetledger.domain import is_valid_event
from fleetledger.functions.dates import utc_date
from fleetledger.operators.profiling import union_with_label
from fleetledger.session import run_concurrently
from fleetledger.sources import csv_records
from fleetledger.sources.batch_tables import AppendLog, EventLog
from fleetledger.sources.download import FILE_PATTERN, Download
from fleetledger.sources.files import escape_glob, glob, ensure_visible_path
from fleetledger.sources.scratch import materialize
from fleetledger.streaming.job import StreamJob, create_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_download_stream(
    spark: SparkSession, source_dir: str, copy_dir: str
) -> DataFrame:
    """Stream the records of the CSV files that land in ``source_dir``.

    A file too large for one task arrives as a single row with its path in ``large_file``. Hidden
    files, which Spark would skip, are read from ``copy_dir``, which must stay the same across
    restarts. While the stream runs, call :func:`copy_hidden_files` to pick up new hidden files.
    """
    copy_hidden_files(spark, source_dir, copy_dir)
    return _read_record_stream(spark, source_dir).union(
        _read_record_stream(spark, copy_dir)
    )


def copy_hidden_files(spark: SparkSession, source_dir: str, copy_dir: str) -> None:
    """Copy CSV files whose names start with ``_`` or ``.`` to readable paths in ``copy_dir``."""
    for name in glob(spark, source_dir, FILE_PATTERN):
        ensure_visible_path(spark, f"{source_dir}/{name}", copy_dir)


def _read_record_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    pattern = f"{escape_glob(source_dir)}/{FILE_PATTERN}"
    listing = (
        create_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(pattern)
    )
    large_files = listing.where(csv_records.is_large_file()).select(
        F.col("path").alias("large_file")
    )
    records = csv_records.read_small_file_records(create_stream_reader(spark), pattern)
    return records.unionByName(large_files, allowMissingColumns=True)


class DownloadIngest(StreamJob):
    """Stages valid records from :func:`read_download_stream` and quarantines the rest."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        quarantine_schema = StructType.fromDDL(
            "file_name string, reason string, column_name string, csv_text string"
        )
        staging_schema = StructType([quarantine_schema["file_name"], *schemas.DOWNLOAD])
        self.staging = AppendLog(spark, f"{root}/staging", staging_schema)
        self.quarantine = AppendLog(spark, f"{root}/quarantine", quarantine_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        records = batch.where(F.col("large_file").isNull()).drop("large_file")
        large_paths = [
            escape_glob(path)
            for (path,) in batch.select("large_file").dropna().collect()
        ]
        if large_paths:
            records = records.unionByName(
                csv_records.read_large_file_records(self.spark, large_paths)
            )
        download = Download.of_records(records).parsed_once()
        run_concurrently(
            self.spark,
            lambda: self.staging.add(download.accepted(), batch_id),
            lambda: self.quarantine.add(download.rejected(), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the loaded and rejected record counts for each file."""
        logs = {"loaded_rows": self.staging, "rejected_rows": self.quarantine}
        labeled = union_with_label(
            {name: log.read().select("file_name") for name, log in logs.items()}, "kind"
        )
        counts = (F.count_if(F.col("kind") == name).alias(name) for name in logs)
        return labeled.groupBy("file_name").agg(*counts)


class FeedIngest(StreamJob):
    """Stores deduplicated device events partitioned by arrival date, quarantining invalid ones."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        dedup_schema = schemas.select_fields(schemas.FEED, "event_id", "received_at")
        event_schema = StructType(
            [*schemas.FEED, StructField("received_date", DateType())]
        )
        self._seen = EventLog(
            spark, f"{root}/seen", dedup_schema, "event_id", "received_at"
        )
        self.events = AppendLog(
            spark, f"{root}/events", event_schema, partition_by=["received_date"]
        )
        self.quarantine = AppendLog(spark, f"{root}/quarantine", event_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = self._seen.unseen(batch, batch_id)
        new_events = materialize(
            deduplicated.withColumn("received_date", utc_date(F.col("received_at")))
        )
        run_concurrently(
            self.spark,
            lambda: self.events.add(new_events.where(is_valid_event()), batch_id),
            lambda: self.quarantine.add(new_events.where(~is_valid_event()), batch_id),
            lambda: self._seen.admit(new_events, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the stored and quarantined event counts for each arrival date."""
        logs = {"stored": self.events.read(), "quarantined": self.quarantine.read()}
        grouped = union_with_label(logs, "outcome").groupBy("received_date", "outcome")
        return grouped.agg(F.count("*").alias("event_count"))
