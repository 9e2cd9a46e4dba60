"""Hash-based clustering of stored rows, so that small batches can skip most of the data.

Each file is sorted by a ``BUCKET`` column and written with small pages. Filtering on the
buckets of the requested keys lets Parquet skip all other pages. The filter only prunes the
scan; the remaining rows must still be matched by key.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
BUCKETS = 1 << 16
# Above this many buckets almost no pages can be skipped, so fall back to a full scan.
MOST_BUCKETS_LISTED = 2_048
WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class Near(NamedTuple):
    """A bucket filter for a set of ``key`` values. ``buckets=None`` selects all buckets."""

    key: str
    buckets: list[int] | None

    @classmethod
    def values_of(cls, rows: DataFrame, key: str) -> "Near":
        """Build a bucket filter from the ``key`` values in ``rows``."""
        bucket_rows = rows.select(_bucket(key)).distinct().take(MOST_BUCKETS_LISTED + 1)
        return cls.among([row[0] for row in bucket_rows], key)

    @classmethod
    def hashes_of(cls, hashes: Iterable[int], key: str) -> "Near":
        """Build a bucket filter from the ``xxhash64`` hashes of ``key`` values."""
        return cls.among(sorted({value % BUCKETS for value in hashes}), key)

    @classmethod
    def among(cls, buckets: list[int], key: str) -> "Near":
        """Build a bucket filter from distinct buckets, selecting all if there are too many."""
        return cls(key, buckets if len(buckets) <= MOST_BUCKETS_LISTED else None)


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare rows for writing: one copy per clustering key, sorted by bucket in each partition."""
    if not keys:
        return rows
    buckets = (_bucket(key) + key_index * BUCKETS for key_index, key in enumerate(keys))
    return rows.withColumn(BUCKET, F.explode(F.array(*buckets))).sortWithinPartitions(
        BUCKET
    )


def select_clustered_copy(
    stored: DataFrame, keys: Sequence[str], near: Near | None
) -> DataFrame:
    """Select one copy of the rows from :func:`cluster_by_keys`, optionally pruned by ``near``."""
    if keys:
        key, buckets = near or Near(keys[0], None)
        offset = keys.index(key) * BUCKETS
        predicate = f"BETWEEN {offset} AND {offset + BUCKETS - 1}"
        if buckets is not None:
            predicate = (
                f"IN ({', '.join(str(offset + bucket) for bucket in buckets) or -1})"
            )
        # Folders written without a bucket column are read in full.
        stored = stored.where(f"{BUCKET} IS NULL OR {BUCKET} {predicate}")
    return stored.drop(BUCKET)


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
