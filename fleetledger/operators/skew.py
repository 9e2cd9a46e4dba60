"""Detect skewed keys that have too many rows for one task, and salt their rows.

Placeholder serials, pool accounts and nulls can each make up a large fraction of a table.
Skewed keys are detected on a sample and only control how rows are partitioned: a false
negative or false positive affects a job's load balancing, never its result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.text import column, quote_name
from fleetledger.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
HEAVY_KEY_ROWS = 2_000
# A key outside the top 256 has less than 1/256 of the rows and is not salted.
MAX_HEAVY_KEYS = 256
MIN_SLICE_ROWS = 200
SLICES_PER_PARTITION = 4


class HeavyKeys:
    """A table's skewed keys, stored as key hashes with their number of salt buckets (slices).

    Detection is lazy, so a join that does not need the keys triggers no scan.
    """

    def __init__(self, detect: Callable[[], Mapping[int, int]] = dict) -> None:
        self._find = detect

    @cached_property
    def slices_by_hash(self) -> Mapping[int, int]:
        """Mapping from each skewed key's hash to its number of salt buckets."""
        return self._find()

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    def __or__(self, other: "HeavyKeys") -> "HeavyKeys":
        # Sort so that a key present on both sides keeps the larger bucket count.
        return HeavyKeys(
            lambda: dict(
                sorted([*self.slices_by_hash.items(), *other.slices_by_hash.items()])
            )
        )

    def passed_on(self, rows: DataFrame, join_key: str, key: str) -> "HeavyKeys":
        """Return the values of ``key`` that become skewed after joining ``rows`` to this table.

        A single asset with a placeholder serial is enough to make its owner a skewed key in
        the result.
        """

        def detect() -> dict[int, int]:
            num_buckets = F.least(
                F.sum(self.slices([join_key])), F.lit(_max_salt_buckets(rows))
            )
            by_key_hash = rows.where(self.holds([join_key])).groupBy(
                F.expr(_key_hash_sql([key]))
            )
            top_keys_df = by_key_hash.agg(num_buckets.alias("slices")).orderBy(
                F.desc("slices")
            )
            return dict(top_keys_df.take(MAX_HEAVY_KEYS))

        return HeavyKeys(lambda: detect() if self else {})

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a non-null boolean expression that is true if the row's key is skewed."""
        return F.expr(self.holds_sql(keys))

    def holds_sql(self, keys: Sequence[str]) -> str:
        """Return :meth:`holds` as a SQL expression."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.slices_by_hash)
        return f"{_key_hash_sql(keys)} IN ({hashes})" if self else "FALSE"

    def slices(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if it is not skewed."""
        return F.expr(self.slices_sql(keys))

    def slices_sql(self, keys: Sequence[str]) -> str:
        """Return :meth:`slices` as a SQL expression."""
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.slices_by_hash.items()
        )
        return (
            f"if({self.holds_sql(keys)}, map({entries})[{_key_hash_sql(keys)}], 1)"
            if self
            else "1"
        )


def find_skewed_keys_per_table(*key_dfs: DataFrame) -> list[HeavyKeys]:
    """Detect the skewed keys of each DataFrame of key columns in a single job."""
    get_skew = cache(lambda: _measure_skew(key_dfs))
    return [
        HeavyKeys(lambda index=index: get_skew()[index])
        for index in range(len(key_dfs))
    ]


def find_skewed_keys(rows: DataFrame, *keys: str) -> HeavyKeys:
    """Detect the skewed values of one table's key columns."""
    return HeavyKeys(lambda: _measure_skew([rows.select(*map(column, keys))])[0])


def skewed_keys_from_counts(
    counts_df: DataFrame, key: str, count_col: str
) -> HeavyKeys:
    """Detect skewed keys from precomputed row counts per key."""

    def detect() -> dict[int, int]:
        num_buckets = F.least(
            F.ceil(F.col(count_col) / MIN_SLICE_ROWS),
            F.lit(_max_salt_buckets(counts_df)),
        )
        top_keys_df = counts_df.where(F.col(count_col) >= HEAVY_KEY_ROWS).orderBy(
            F.desc(count_col)
        )
        return dict(
            top_keys_df.select(F.expr(_key_hash_sql([key])), num_buckets).take(
                MAX_HEAVY_KEYS
            )
        )

    return HeavyKeys(detect)


def row_salt() -> Column:
    """Return a hash-based salt for each row that is deterministic across task retries.

    The input partition ID is included so that exact duplicates are also spread out.
    """
    return F.xxhash64("*", F.spark_partition_id())


def _measure_skew(key_dfs: Sequence[DataFrame]) -> list[dict[int, int]]:
    def sample_top_keys(index: int, key_df: DataFrame) -> DataFrame:
        return (
            key_df.sample(SAMPLE_FRACTION, seed=index)
            .groupBy(F.expr(_key_hash_sql(key_df.columns)).alias("key"))
            .count()
            .where(f"count >= {math.ceil(HEAVY_KEY_ROWS * SAMPLE_FRACTION)}")
            .orderBy(F.desc("count"))
            .limit(MAX_HEAVY_KEYS)
            .selectExpr(str(index), "key", "count")
        )

    max_buckets = _max_salt_buckets(key_dfs[0])
    top_keys_df = reduce(
        DataFrame.union, (sample_top_keys(*args) for args in enumerate(key_dfs))
    )
    bucket_counts = [{} for _ in key_dfs]
    for index, key_hash, sample_count in top_keys_df.collect():
        bucket_counts[index][key_hash] = min(
            math.ceil(sample_count / SAMPLE_FRACTION / MIN_SLICE_ROWS), max_buckets
        )
    return bucket_counts


def _max_salt_buckets(rows: DataFrame) -> int:
    return SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote_name, keys))})"
