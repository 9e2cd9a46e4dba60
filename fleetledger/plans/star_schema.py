"""Star schema of the audit, for dashboards to query."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.draws import row_hash
from fleetledger.plans.audit import asset_audit
from fleetledger.sources.scratch import materialize
from fleetledger.sources.warehouse import Warehouse

FACT_TABLE = "fact_audit"

# Maps each dimension table to its surrogate key and attribute columns.
DIMENSIONS = {
    "dim_model": ("model_key", ("device_category", "manufacturer", "model_name")),
    "dim_campus": ("campus_key", ("campus",)),
    "dim_audit_status": ("status_key", ("audit_status",)),
}


def write_star_schema(
    warehouse: Warehouse, assets: DataFrame, enrollment: DataFrame
) -> None:
    """Overwrite the dimension tables and the fact table.

    Each surrogate key is a hash of the dimension's attributes. This avoids a skewed join on
    low-cardinality dimension values and keeps the keys stable across runs.
    """
    asset_columns = ["manufacturer", "model_name", "campus"]
    audit_df = materialize(asset_audit(assets, enrollment, asset_columns=asset_columns))
    dimension_columns = [
        column for _, columns in DIMENSIONS.values() for column in columns
    ]
    combinations = materialize(audit_df.select(dimension_columns).distinct())
    warehouse.replace_all(
        {
            table: _build_dimension(combinations, *spec)
            for table, spec in DIMENSIONS.items()
        }
    )
    surrogate_keys = (
        row_hash(key, columns).alias(key) for key, columns in DIMENSIONS.values()
    )
    facts = audit_df.select(
        "serial_number", "asset_owner", "enrolled_user", *surrogate_keys
    )
    warehouse.replace(FACT_TABLE, facts)


def count_facts(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Count facts by the given dimension attributes, pre-aggregating before the joins."""
    keys = [key for key, _ in DIMENSIONS.values()]
    counts = warehouse.read(FACT_TABLE).groupBy(keys).count()
    for table, (key, _) in DIMENSIONS.items():
        counts = counts.join(warehouse.read(table), key)
    return counts.groupBy(*attributes).agg(F.sum("count").alias("row_count"))


def _build_dimension(
    combinations: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    """Return distinct attribute values with surrogate keys; fails on an unlikely hash collision."""
    keyed_df = (
        combinations.select(*columns).distinct().withColumn(key, row_hash(key, columns))
    )
    has_collision = F.count("*").over(Window.partitionBy(key)) > 1
    checked_key = F.when(
        has_collision, F.raise_error(f"Two values share a {key}")
    ).otherwise(F.col(key))
    return keyed_df.select(checked_key.alias(key), *columns)
