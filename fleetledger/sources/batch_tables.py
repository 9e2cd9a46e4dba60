"""Parquet tables that are updated incrementally, one batch at a time.

Writes are keyed by batch id and scale with the size of the batch, not the table. Replaying
a batch after a crash is therefore idempotent, which gives the incremental and streaming jobs
exactly-once semantics. Batch ids must increase: a lower id is treated as a replay.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fleetledger.sources import files
from fleetledger.sources.clustering import (
    BUCKET,
    WRITE_OPTIONS,
    Near,
    cluster_by_keys,
    select_clustered_copy,
)
from fleetledger.sources.tables import create_empty_df

# Batch id reserved for a table's initial state, before its first batch.
OPENING_BATCH = -1
MERGE_WIDTH = 8

Filter = Callable[[DataFrame], DataFrame]


class _BatchFolder(NamedTuple):
    """An aggregate table folder covering batches ``first_batch`` through ``batch_id``."""

    batch_id: int
    first_batch: int
    generation: int
    path: str


class _EventFolder(NamedTuple):
    """An event log batch folder, with its max arrival and event times in epoch microseconds."""

    batch_id: int
    last_arrival: int
    last_time: int
    path: str


class AggregateTable:
    """An incrementally maintained table holding ``fold`` applied to all rows ever added.

    ``fold`` must be an aggregation that can be reapplied to its own output, such as a sum or
    the latest row per key. Every ``MERGE_WIDTH`` folders of one generation are compacted into
    one folder of the next, keeping both read and write amplification logarithmic.
    Reads can pass ``near`` to prune by the values of one of the ``clustered_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        clustered_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self._fold = fold
        self._clustered_by = clustered_by

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, or None if there is none."""
        return next((part.batch_id for part in self._parts()), None)

    def has(self, batch_id: int) -> bool:
        """Return whether the given batch, or a later one, has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. Readers never see a failed attempt."""
        parts = self._parts()
        if parts and parts[0].batch_id >= batch_id:
            return
        to_compact, generation = [], 0
        while (
            len(peers := [p for p in parts if p.generation == generation])
            >= MERGE_WIDTH - 1
        ):
            to_compact, generation = to_compact + peers, generation + 1
        first_batch = to_compact[-1].first_batch if to_compact else batch_id
        aggregated_df = self._fold(
            rows.select(self.schema.names).union(self._scan(to_compact))
        )
        folder = _new_batch_path(self.root, batch_id, first_batch, generation)
        _write_batch_folder(aggregated_df.to(self.schema), folder, self._clustered_by)

    def read(
        self,
        before: int | None = None,
        narrow: Filter | None = None,
        near: Near | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just prior to batch ``before``.

        ``narrow`` and ``near`` filter before aggregation, so they must keep or drop whole groups.
        """
        parts = self._parts(before)
        df = (
            self._scan(parts, near)
            if narrow is None
            else narrow(self._scan(parts, near))
        )
        return self._fold(df) if len(parts) > 1 else df

    def unfolded(
        self, before: int | None = None, near: Near | None = None
    ) -> DataFrame:
        """Return the stored partial aggregates, skipping the final aggregation and its shuffle."""
        return self._scan(self._parts(before), near)

    def added_by(self, batch_id: int) -> DataFrame | None:
        """Return one batch's aggregated rows, or None if no folder holds only that batch."""
        matching = [
            part
            for part in self._parts()
            if part.first_batch == part.batch_id == batch_id
        ]
        return self._scan(matching) if matching else None

    def _parts(self, before: int | None = None) -> list[_BatchFolder]:
        """List the committed folders that together cover each batch exactly once, newest first."""
        parts = []
        for part in _list_batch_folders(self.spark, self.root, _BatchFolder, before):
            is_covered = parts and part.batch_id >= parts[-1].first_batch
            if not is_covered and files.is_write_complete(self.spark, part.path):
                parts.append(part)
        return parts

    def _scan(self, parts: list[_BatchFolder], near: Near | None = None) -> DataFrame:
        folders = [part.path for part in parts]
        return _read_batch_folders(
            self.spark, self.schema, folders, self._clustered_by, near
        )


class CountedTable(AggregateTable):
    """A table of distinct rows with a ``row_count``, which lets later batches retract rows."""

    def __init__(
        self, spark: SparkSession, root: str, row_schema: StructType, *clustered_by: str
    ) -> None:
        def sum_row_counts(rows: DataFrame) -> DataFrame:
            grouped = rows.groupBy(rows.drop("row_count").columns)
            return grouped.agg(F.sum("row_count").alias("row_count")).where(
                "row_count <> 0"
            )

        schema = StructType([*row_schema, StructField("row_count", LongType())])
        super().__init__(spark, root, schema, sum_row_counts, clustered_by)

    def difference(self, outdated_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Return the delta that retracts ``outdated_df`` from the table and inserts ``current_df``.

        If ``current_df`` has no ``row_count`` column, each row counts once.
        """
        if "row_count" not in current_df.columns:
            current_df = current_df.withColumn("row_count", F.lit(1))
        retracted_df = outdated_df.withColumn("row_count", -F.col("row_count"))
        return current_df.select(self.schema.names).union(
            retracted_df.select(self.schema.names)
        )


class AppendLog:
    """An append-only table, partitioned by ``partition_by`` and then by batch id."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self._partition_by = partition_by

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch. A replay overwrites the earlier attempt."""
        rows = rows.select(*self.schema.names, F.lit(batch_id).alias("batch_id"))
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by)
        writer = rows.write.partitionBy(*self._partition_by, "batch_id").mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.root)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        folders = [self.root] if files.exists(self.spark, self.root) else []
        return _read_batch_folders(self.spark, self.schema, folders).select(
            self.schema.names
        )


class NewEvents(NamedTuple):
    """A batch's new events. ``since`` is a lower bound on event time, in epoch microseconds."""

    rows: DataFrame
    since: int


class EventLog:
    """An event log deduplicated by ``key``. ``time`` names the event time column.

    A redelivered event matches the original in every column, including ``received_at``. Each
    folder name records its batch's latest arrival time, so a new batch is deduplicated against
    only the few folders that overlap its arrival range. Unlike a watermark, this catches
    arbitrarily late duplicates, and it keeps no unbounded state on executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        time: str,
        clustered_by: Sequence[str] = (),
    ) -> None:
        self._clustered_by = clustered_by
        self.spark = spark
        self.root = root
        self.schema = schema
        self._key = key
        self._time = time

    def extent(self, is_event: Column) -> Column:
        """Build an aggregate of the min and max arrival and event times of ``is_event`` rows."""
        arrival, time = (
            F.when(is_event, F.unix_micros(c)) for c in ("received_at", self._time)
        )
        return F.array(F.min(arrival), F.max(arrival), F.min(time), F.max(time))

    def admit(
        self,
        events: DataFrame,
        batch_id: int,
        time_bounds: Sequence[int | None] | None = None,
    ) -> NewEvents | None:
        """Write and return the events not seen in earlier batches, or None for an empty batch.

        Pass the precomputed :meth:`extent` as ``time_bounds`` to avoid an extra scan.
        """
        if time_bounds is None:
            (time_bounds,) = events.agg(self.extent(F.lit(True))).first()
        first_arrival, last_arrival, first_time, last_time = time_bounds
        if first_arrival is None:
            return None
        folders = self._finished(lambda folder: folder.batch_id == batch_id)
        if not folders:
            new_events = self._unseen(
                events.select(self.schema.names), first_arrival, batch_id
            )
            folders = [_new_batch_path(self.root, batch_id, last_arrival, last_time)]
            _write_batch_folder(new_events, folders[0], self._clustered_by)
        stored_events = _read_batch_folders(
            self.spark, self.schema, folders, self._clustered_by
        )
        return NewEvents(stored_events, first_time)

    def added_by(self, batch_id: int, near: Near | None = None) -> DataFrame:
        """Return the events first seen in the given batch."""
        folders = self._finished(lambda folder: folder.batch_id == batch_id)
        return _read_batch_folders(
            self.spark, self.schema, folders, self._clustered_by, near
        )

    def unseen(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return the events not seen in earlier batches, with all columns, without writing them."""
        (first_arrival,) = events.agg(F.min(F.unix_micros("received_at"))).first()
        return (
            events
            if first_arrival is None
            else self._unseen(events, first_arrival, batch_id)
        )

    def read(
        self, since: int, before: int | None = None, near: Near | None = None
    ) -> DataFrame:
        """Read events from ``since`` (epoch microseconds), optionally prior to batch ``before``."""
        folders = self._finished(lambda folder: folder.last_time >= since, before)
        return self._since(folders, self._time, since, near)

    def _unseen(
        self, events: DataFrame, first_arrival: int, batch_id: int
    ) -> DataFrame:
        overlapping = self._finished(
            lambda folder: folder.last_arrival >= first_arrival, batch_id
        )
        seen_events = self._since(overlapping, "received_at", first_arrival, None)
        return events.distinct().join(seen_events, self._key, "anti")

    def _finished(
        self, predicate: Callable[[_EventFolder], bool], before: int | None = None
    ) -> list[str]:
        matching = filter(
            predicate, _list_batch_folders(self.spark, self.root, _EventFolder, before)
        )
        return [
            folder.path
            for folder in matching
            if files.is_write_complete(self.spark, folder.path)
        ]

    def _since(
        self, folders: list[str], time_col: str, micros: int, near: Near | None
    ) -> DataFrame:
        events = _read_batch_folders(
            self.spark, self.schema, folders, self._clustered_by, near
        )
        return events.where(F.col(time_col) >= F.timestamp_micros(F.lit(micros)))


def _new_batch_path(root: str, *name_parts: int) -> str:
    """Return a unique folder path for a write attempt, so that retries never overwrite data."""
    return f"{root}/{'_'.join(map(str, name_parts))}_{uuid.uuid4().hex}"


def _list_batch_folders[T: (_BatchFolder, _EventFolder)](
    spark: SparkSession, root: str, kind: type[T], before: int | None
) -> list[T]:
    """List the folders of all write attempts, committed or not, newest batch first."""
    names = files.glob(spark, root, "[-0-9]*_*_*_*")
    folders = (
        kind(*map(int, name.split("_")[:-1]), f"{root}/{name}") for name in names
    )
    return sorted(
        (f for f in folders if before is None or f.batch_id < before), reverse=True
    )


def _write_batch_folder(
    rows: DataFrame, folder: str, clustered_by: Sequence[str]
) -> None:
    options = WRITE_OPTIONS if clustered_by else {}
    files.write_marked(cluster_by_keys(rows, clustered_by), folder, **options)


def _read_batch_folders(
    spark: SparkSession,
    schema: StructType,
    folders: Collection[str],
    clustered_by: Sequence[str] = (),
    near: Near | None = None,
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(
        StructType([*schema, StructField(BUCKET, IntegerType())])
    )
    return select_clustered_copy(
        reader.parquet(*map(files.escape_glob, folders)), clustered_by, near
    )
