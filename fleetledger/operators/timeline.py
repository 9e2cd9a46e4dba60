"""Skew-tolerant running aggregates over each key's ordered rows.

A window partitioned by key puts all of a key's rows in one task. Here the rows of skewed
keys are range-partitioned into chunks that are scanned in parallel, and each chunk's result
is combined with the aggregate of the preceding chunks. Other keys use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.joins import join_using
from fleetledger.operators.skew import HeavyKeys, find_skewed_keys, row_salt
from fleetledger.sources.scratch import materialize

_CHUNK_COLUMN = "_chunk"

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``. Create instances with :meth:`of`."""

    key: str
    order: tuple[str, ...]
    light: DataFrame
    chunks: DataFrame | None = None
    chunk_steps: tuple[_Transform, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        heavy: HeavyKeys | None = None,
    ) -> Self:
        """Build a timeline. Rows that tie on ``order_by`` are scanned in arbitrary order."""
        if heavy is None:
            heavy = find_skewed_keys(df, key)
        if not heavy:
            return cls(key, tuple(order_by), df)
        # Checkpoint to pin the range boundaries, which Spark would otherwise resample on each use.
        chunks_df = materialize(
            df.where(heavy.holds([key]))
            .withColumn("_salt", row_salt())
            .repartitionByRange(key, *order_by, "_salt")
            .withColumn(_CHUNK_COLUMN, F.spark_partition_id())
            .drop("_salt")
        )
        return cls(key, tuple(order_by), df.where(~heavy.holds([key])), chunks_df)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.chunks is None:
            return self.light
        # Hash partitioning would give some tasks several chunks and others none.
        partitioned_df = self.chunks.repartitionById(
            max(self.chunks.rdd.getNumPartitions(), 1), _CHUNK_COLUMN
        )
        return self.light.unionByName(
            self._after_steps(partitioned_df).drop(_CHUNK_COLUMN)
        )

    def where(self, condition: Column) -> Self:
        """Keep the rows that match the condition."""
        return self._then(lambda df: df.where(condition))

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add the last non-null ``value`` among the key's preceding rows."""
        scanned = self._scan(output_col, self._positioned(value), F.max, F.greatest)
        return scanned._then(
            lambda df: df.withColumn(output_col, F.col(output_col)["value"])
        )

    def with_next(self, output_col: str, value: Column) -> Self:
        """Add the first non-null ``value`` among the key's following rows."""
        scanned = self._scan(
            output_col, self._positioned(value), F.min, F.least, direction=F.desc
        )
        return scanned._then(
            lambda df: df.withColumn(output_col, F.col(output_col)["value"])
        )

    def with_earlier_max(self, output_col: str, value: Column) -> Self:
        """Add the maximum ``value`` among the key's preceding rows."""
        return self._scan(output_col, value, F.max, F.greatest)

    def with_max_so_far(self, output_col: str, value: Column) -> Self:
        """Add the running maximum of ``value``, including the current row.

        The frame includes every tied row that an earlier scan may have ordered before this one.
        """
        return self._scan(output_col, value, F.max, F.greatest, inclusive=True)

    def with_row_number(self, output_col: str) -> Self:
        """Add the 1-based row number within each key."""
        scanned = self._scan(
            output_col, F.lit(1), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )
        return scanned._then(
            lambda df: df.withColumn(output_col, F.zeroifnull(output_col) + 1)
        )

    def _positioned(self, value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*self.order, value.alias("value")))

    def _then(self, step: _Transform, chunk_step: _Transform | None = None) -> Self:
        chunk_steps = (*self.chunk_steps, chunk_step or step)
        return replace(self, light=step(self.light), chunk_steps=chunk_steps)

    def _after_steps(self, chunks_df: DataFrame) -> DataFrame:
        return reduce(lambda df, step: step(df), self.chunk_steps, chunks_df)

    def _scan(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = F.asc,
        inclusive: bool = False,
    ) -> Self:
        """Add ``aggregate(value)`` over the preceding rows in the given sort direction."""
        chunk_keys = [self.key, _CHUNK_COLUMN]

        def running_agg(
            expr: Column,
            partition_by: list[str],
            order_by: Sequence[str],
            inclusive: bool,
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return aggregate(expr).over(window if inclusive else preceding_window)

        def scan_keys(df: DataFrame) -> DataFrame:
            return df.withColumn(
                output_col, running_agg(value, [self.key], self.order, inclusive)
            )

        def scan_chunks(df: DataFrame) -> DataFrame:
            totals_df = (
                self._after_steps(self.chunks)
                .groupBy(chunk_keys)
                .agg(aggregate(value).alias(output_col))
            )
            prefix = running_agg(
                F.col(output_col), [self.key], [_CHUNK_COLUMN], inclusive=False
            ).alias("_carried")
            # Chunks are ranges, so this has at most one row per partition plus one per skewed key.
            prefixes_df = F.broadcast(totals_df.select(*chunk_keys, prefix))
            local_df = df.withColumn(
                output_col, running_agg(value, chunk_keys, self.order, inclusive)
            )
            joined_df = join_using(
                local_df, prefixes_df, chunk_keys, "left", null_safe=True
            )
            return joined_df.withColumn(
                output_col, combine(F.col(output_col), F.col("_carried"))
            ).drop("_carried")

        return self._then(scan_keys, scan_chunks)
