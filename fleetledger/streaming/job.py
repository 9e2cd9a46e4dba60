"""Base class and stream readers shared by all streaming jobs.

Events can be days late and must still be counted, so the jobs cannot use a watermark, and without
one Spark's state store would grow without bound. They keep their state in tables instead; see
:mod:`fleetledger.sources.batch_tables`.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from fleetledger.sources.files import escape_glob

FILES_PER_BATCH = 10_000
# By default Spark skips files over a week older than the newest, which is common in backfills.
_MAX_FILE_AGE = "365000d"


def create_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that processes a backlog in micro-batches of bounded size."""
    # Without recursiveFileLookup, one file with a bracket in its name makes Spark read
    # the other files in that batch twice.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir``."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(escape_glob(source_dir))
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    A new instance on the same root resumes where the last one stopped. The tables and checkpoint
    share batch IDs, so reset a job by using a new root, never by deleting only one of them.
    The input streams can come from any source that has the expected columns.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or process available data and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the inputs into the single stream that :meth:`process` needs."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the same batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""
