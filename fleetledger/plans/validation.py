"""Raw table validation: malformed dates, invalid rows, duplicate keys and referential integrity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.domain import is_active, is_inactive
from fleetledger.functions.dates import date_sql, is_malformed_date
from fleetledger.functions.text import is_null_or_empty
from fleetledger.operators.profiling import union_with_label
from fleetledger.sources.warehouse import Warehouse

VALID_ASSETS_TABLE = "passed_assets"
ASSET_QUARANTINE_TABLE = "quarantine_assets"


def find_malformed_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values in ``columns`` that strict cleaning would reject, with their counts.

    Dates have low cardinality, so values are aggregated first and each is parsed only once.
    """
    date_strings = df.unpivot([], list(columns), "column_name", "bad_value")
    counts = date_strings.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count")
    )
    return counts.where(F.when(is_malformed_date("bad_value"), F.col("row_count")) > 0)


def detect_date_formats(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Return each value in ``columns`` with its first matching format, parsed date and count."""
    date_strings = df.unpivot([], list(columns), "column_name", "date_text").where(
        "date_text <> ''"
    )
    counts = date_strings.groupBy("column_name", "date_text").agg(
        F.count("*").alias("row_count")
    )
    format_matches = (
        F.when(F.expr(date_sql("date_text", [fmt])).isNotNull(), fmt) for fmt in formats
    )
    return counts.select(
        "column_name",
        "date_text",
        F.coalesce(*format_matches).alias("matched_format"),
        F.expr(date_sql("date_text", formats)).alias("parsed_date"),
        "row_count",
    )


def build_asset_rules() -> dict[str, Column]:
    """Map each asset validation rule to a predicate that is true when a row violates it."""
    price = F.col("purchase_price_usd")
    return {
        "no_asset_id": is_null_or_empty(F.col("asset_id")),
        "no_serial": is_null_or_empty(F.col("serial_number")),
        "unknown_status": ~is_active() & ~is_inactive(),
        "bad_price": price.isNull() | (price <= 0),
        "malformed_date": F.greatest(
            *map(is_malformed_date, schemas.ASSET_DATE_COLUMNS)
        ),
        "active_without_owner": is_active() & F.col("assigned_to_id").isNull(),
    }


def validate_assets(assets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the valid rows and quarantine the rest with their ``broken_rules``.

    Returns stored row counts for each violated rule, plus ``quarantined`` and ``passed`` totals.
    """
    rules = build_asset_rules()
    is_invalid = F.greatest(*rules.values())
    broken_rules = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in rules.items()))
    )
    quarantined = assets.where(is_invalid).withColumn("broken_rules", broken_rules)
    warehouse.replace_all(
        {
            VALID_ASSETS_TABLE: assets.where(~is_invalid),
            ASSET_QUARANTINE_TABLE: quarantined,
        }
    )
    violation_counts = warehouse.read(ASSET_QUARANTINE_TABLE).agg(
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in rules
        ),
        F.count("*").alias("quarantined"),
    )
    passed_count = warehouse.read(VALID_ASSETS_TABLE).agg(F.lit("passed"), F.count("*"))
    return violation_counts.unpivot([], None, "rule_name", "row_count").union(
        passed_count
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null values that occur more than once in a key column.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    distinct_rows = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    return (
        distinct_rows.unpivot("_copies", list(keys), "column_name", "key_value")
        .where(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count each non-null child key that has no parent key. Both inputs must have one column."""
    counts = child_keys.toDF("orphan_value").dropna().groupBy("orphan_value").count()
    orphans = counts.join(
        parent_keys.toDF("orphan_value").distinct(), "orphan_value", "anti"
    )
    return orphans.withColumnRenamed("count", "row_count")


def find_foreign_key_violations(
    assets: DataFrame, enrollment: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the asset owners, enrolled users and enrolled serials that have no parent record."""
    employee_ids = employees.select("employee_id")
    foreign_keys = {
        "asset_owner": (assets.select("assigned_to_id"), employee_ids),
        "enrolled_user": (enrollment.select("primary_user"), employee_ids),
        "enrolled_serial": (
            enrollment.select("serial_number"),
            assets.select("serial_number"),
        ),
    }
    return union_with_label(
        {name: find_orphan_keys(*key_dfs) for name, key_dfs in foreign_keys.items()},
        "link_name",
    )
