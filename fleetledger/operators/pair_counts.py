"""Count the rows of a full outer join without materializing the row pairs of skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import join_using
from fleetledger.operators.skew import HeavyKeys, find_skewed_keys_per_table


def count_pairs(
    left: DataFrame,
    right: DataFrame,
    on: str,
    compare: tuple[str, str],
    *,
    null_safe: bool = False,
    heavy: Sequence[HeavyKeys] | None = None,
) -> DataFrame:
    """Return the full outer join on ``on`` as weighted rows, ready for aggregation.

    ``compare`` names one column from each side. They are replaced by ``agree``, the result of
    their null-safe comparison, which is false for unmatched rows. All other columns pass
    through and should be categorical. ``row_count`` is the number of joined rows that each
    output row represents.

    A placeholder key with a million rows on each side produces 10^12 pairs. Skewed keys are
    therefore counted from group sizes, in time linear in their row count.
    """
    left_skew, right_skew = heavy or find_skewed_keys_per_table(
        left.select(on), right.select(on)
    )
    skewed_keys = left_skew | right_skew
    if not skewed_keys:
        return _count_pairs_by_row(left, right, on, compare, null_safe)
    is_skewed = skewed_keys.holds([on])
    unskewed_df = _count_pairs_by_row(
        left.where(~is_skewed), right.where(~is_skewed), on, compare, null_safe
    )
    skewed_df = _count_pairs_by_key(
        left.where(is_skewed), right.where(is_skewed), on, compare, null_safe
    )
    return unskewed_df.unionByName(skewed_df)


def _count_pairs_by_row(
    left: DataFrame,
    right: DataFrame,
    on: str,
    compare: tuple[str, str],
    null_safe: bool,
) -> DataFrame:
    left_col, right_col = compare
    joined_df = join_using(
        left.withColumn("_in_left", F.lit(True)),
        right.withColumn("_in_right", F.lit(True)),
        [on],
        "full",
        null_safe=null_safe,
    )
    is_matched = F.col("_in_left").isNotNull() & F.col("_in_right").isNotNull()
    return joined_df.withColumns(
        {
            "agree": is_matched & F.col(left_col).eqNullSafe(F.col(right_col)),
            "row_count": F.lit(1).cast("bigint"),
        }
    ).drop("_in_left", "_in_right", *compare)


def _count_pairs_by_key(
    left: DataFrame,
    right: DataFrame,
    on: str,
    compare: tuple[str, str],
    null_safe: bool,
) -> DataFrame:
    """Count total and agreeing pairs per key, deriving the disagreeing pairs by subtraction."""

    def count_groups(
        df: DataFrame, value_col: str, count_col: str
    ) -> tuple[DataFrame, DataFrame]:
        group_cols = df.drop(value_col).columns
        by_value = df.groupBy(*group_cols, F.col(value_col).alias("_value")).agg(
            F.count("*").alias(count_col)
        )
        return by_value, by_value.groupBy(group_cols).agg(
            F.sum(count_col).alias(count_col)
        )

    left_by_value, left_totals = count_groups(left, compare[0], "_left_rows")
    right_by_value, right_totals = count_groups(right, compare[1], "_right_rows")
    all_pairs_df = join_using(
        left_totals, right_totals, [on], "full", null_safe=null_safe
    )
    agreeing_df = join_using(
        left_by_value, right_by_value, [on, "_value"], "inner", null_safe=True
    )
    pair_count = F.coalesce("_left_rows", F.lit(1)) * F.coalesce(
        "_right_rows", F.lit(1)
    )
    # Filtering out null keys instead would cause a second scan of each side.
    agree_count = F.when(
        F.col(on).isNotNull() | F.lit(null_safe), pair_count
    ).otherwise(0)
    output_cols = all_pairs_df.drop("_left_rows", "_right_rows").columns

    def select_counts(df: DataFrame, agree: bool, count: Column) -> DataFrame:
        return df.select(
            *output_cols, F.lit(agree).alias("agree"), count.alias("row_count")
        )

    return (
        select_counts(all_pairs_df, False, pair_count)
        .union(select_counts(agreeing_df, False, -agree_count))
        .union(select_counts(agreeing_df, True, agree_count))
        .groupBy(*output_cols, "agree")
        .agg(F.sum("row_count").alias("row_count"))
        .where(F.col("row_count") > 0)
    )
