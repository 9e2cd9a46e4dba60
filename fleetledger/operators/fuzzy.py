"""Fuzzy matching of strings at edit distance 1, using an equi-join instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_single_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of strings that differ by one substitution, insertion or deletion.

    Each input must be a single column of distinct strings, and the column names must differ.

    The join keys of a string are the patterns formed by replacing one character with a wildcard
    or inserting a wildcard at any position. Two strings share a pattern if and only if their edit
    distance is at most 1. A pattern matches at most one string per character in the alphabet,
    plus one, so the join keys cannot be skewed for any input.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    return (
        _with_edit_patterns(left)
        .join(_with_edit_patterns(right), "_pattern")
        .where(F.levenshtein(left_col, right_col, threshold=1) == 1)
        .select(left_col, right_col)
        .distinct()
    )


def _with_edit_patterns(df: DataFrame) -> DataFrame:
    text = F.col(df.columns[0])
    position = F.col("_spot")
    # Even positions insert a wildcard; odd positions replace a character with one.
    prefix_len = F.shiftright(position, 1)
    prefix = F.left(text, prefix_len)
    suffix = F.substr(text, prefix_len + 1 + position % 2)
    exploded = df.withColumn(
        "_spot", F.explode(F.sequence(F.lit(0), 2 * F.length(text)))
    )
    return exploded.select(
        text, F.xxhash64(prefix_len, prefix, suffix).alias("_pattern")
    )
