"""Table profiling. Each profile computes its metrics for all columns in a single scan."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.text import (
    column,
    is_boolean_text,
    is_decimal_text,
    is_integer_text,
)
from fleetledger.operators.ranking import rank_groups


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables by column name, prepending ``label_col`` with each table's mapping key."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def aggregate_columns(
    df: DataFrame, **metrics: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its schema metadata and an aggregate for each metric."""
    column_stats = (
        F.struct(
            F.lit(position).alias("ordinal_position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.nullable).alias("is_nullable"),
            *(
                metric(column(field.name)).alias(name)
                for name, metric in metrics.items()
            ),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return the schema with the table's row count and each column's null count."""
    return aggregate_columns(
        df, row_count=lambda _: F.count("*"), null_count=_null_count
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    counts_df = aggregate_columns(df, null_count=_null_count)
    return counts_df.where(F.col("null_count") > 0).select("column_name", "null_count")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()}
    )


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total null count of each table."""
    profiles_df = union_with_label(
        {name: profile_schema(df) for name, df in tables.items()}
    )
    return profiles_df.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"), F.sum("null_count").alias("null_count")
    )


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Count the occurrences of each non-null value, ranked by descending frequency."""
    value = column(col_name)
    counts_df = (
        df.where(value.isNotNull()).groupBy(value).agg(F.count("*").alias("row_count"))
    )
    return rank_groups(counts_df, [F.desc("row_count"), value])


def infer_types(text_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column.

    Dates remain strings. A column with no non-null values is ``double``, as in pandas.
    """

    def infer_narrowest_type(value: Column) -> Column:
        def all_match(predicate: Callable[[Column], Column]) -> Column:
            return F.bool_and(value.isNull() | predicate(value))

        return (
            F.when(F.count(value) == 0, "double")
            .when(all_match(is_integer_text), "bigint")
            .when(all_match(is_decimal_text), "double")
            .when(all_match(is_boolean_text), "boolean")
            .otherwise("string")
        )

    return aggregate_columns(
        text_df, inferred=infer_narrowest_type, missing_count=_null_count
    ).select(
        "ordinal_position",
        "column_name",
        F.col("inferred").alias("data_type"),
        "missing_count",
    )


def _null_count(value: Column) -> Column:
    return F.count("*") - F.count(value)
