"""Storage interface used by the load and data quality jobs."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetledger.functions.text import column


class Store(Protocol):
    """Named tables, in Spark's catalog (``Warehouse``) or in a database (``SqlDatabase``)."""

    spark: SparkSession

    def read(self, relation: str, /) -> DataFrame:
        """Return the current rows of a table or view."""

    def replace(self, table: str, df: DataFrame, /) -> None:
        """Overwrite a table, creating it if it does not exist."""


def conform_to_schema(
    df: DataFrame, table: str, schema: StructType, *, may_lack: bool
) -> DataFrame:
    """Align ``df`` with a table's schema, matching column names case-insensitively.

    Extra columns raise ``ValueError``. Missing columns do too, unless ``may_lack`` is set, in
    which case they are filled with nulls.
    """
    actual, expected = (
        {name.lower() for name in names} for names in (df.columns, schema.names)
    )
    if mismatched := actual - expected if may_lack else actual ^ expected:
        raise ValueError(
            f"The rows and {table} differ in {', '.join(sorted(mismatched))}"
        )
    common_columns = [
        column(name).alias(name) for name in schema.names if name.lower() in actual
    ]
    return df.select(common_columns).to(schema)
