"""Bounded, deterministic sampling of labelled rows for training the classifiers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53
# Distinct counts are approximate, so sample slightly more candidate rows than needed.
_OVERSAMPLING_FACTOR = 1.25


class SampleSize(NamedTuple):
    """Per-label limits on the number of rows and bytes of text used to fit a model."""

    rows: int
    text_bytes: int


def sample_per_label(
    df: DataFrame, hash_col: str, limit: int, max_labels: int
) -> DataFrame:
    """Sample at most ``limit`` distinct rows per ``label``, selected by a hash of ``hash_col``.

    Only the pre-filtered candidates are shuffled, and duplicate rows count as a single example.
    """
    counts = (
        df.groupBy("label").agg(F.approx_count_distinct(hash_col)).take(max_labels + 1)
    )
    if len(counts) > max_labels:
        raise ValueError(f"There are more than {max_labels} different labels")
    if not counts:
        return df
    fractions = [
        min(_OVERSAMPLING_FACTOR * limit / max(count, 1), 1.0) for _, count in counts
    ]
    fraction = F.map_from_arrays(
        F.lit([label for label, _ in counts]), F.lit(fractions)
    )[F.col("label")]
    uniform_hash = F.pmod(F.xxhash64(hash_col), F.lit(_HASH_RANGE)) / _HASH_RANGE
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, *df.columns)
    )
    candidates = df.where(uniform_hash < fraction).distinct()
    return (
        candidates.withColumn("place", row_number)
        .where(F.col("place") <= limit)
        .drop("place")
    )


def limit_bytes_per_label(
    examples: DataFrame, text_col: str, max_bytes: int
) -> DataFrame:
    """Keep whole examples of each ``label``, in hash order, up to ``max_bytes`` of text."""
    text_bytes = F.octet_length(text_col)
    label_window = Window.partitionBy("label").orderBy(
        F.xxhash64(text_col), *examples.columns
    )
    cumulative_bytes = F.sum(text_bytes).over(
        label_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Drop oversized examples so that a single one cannot use up the whole limit.
    eligible = examples.where(text_bytes <= max_bytes // 8)
    return (
        eligible.withColumn("spent", cumulative_bytes)
        .where(F.col("spent") <= max_bytes)
        .drop("spent")
    )
