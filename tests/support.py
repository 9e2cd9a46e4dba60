"""Helpers for building small tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_arrow_table(
    schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a small DataFrame from in-memory rows."""
    return spark.createDataFrame(to_arrow_table(schema, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in collect_dicts(df))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float error."""
    actual = result_df.toArrow()
    expected = run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_largest_task_share(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> float:
    """Return the fraction of rows in the largest partition, with auto-broadcast joins disabled."""
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, shuffle_conf):
        partition_sizes = [
            size
            for _, size in build_df().groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _to_sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = arrow_table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(values.to_pylist() for values in sorted_table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-18)
    return got == wanted
