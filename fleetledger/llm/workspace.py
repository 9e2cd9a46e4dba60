"""Storage for the intermediate tables of multi-step operators.

Each step is materialized in the shared scratch directory, so losing an executor only affects
the running step. A materialized table also has accurate size statistics and feeds a join through
a plain shuffle, which adaptive query execution (AQE) needs in order to split a skewed key.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fleetledger.session import get_shuffle_partitions
from fleetledger.sources.files import escape_glob, get_filesystem_and_path
from fleetledger.sources.scratch import new_scratch_path

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be megabytes, so the writer must check its buffer size from the first row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary directory, deleted on exit."""
    table_ids = count()
    with _temp_directory(spark, purpose) as temp_dir:
        yield lambda rows: _write(rows, f"{temp_dir}/{next(table_ids)}")


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table bucketed by ``key``, so grouping by it needs no shuffle."""
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    n_buckets = get_shuffle_partitions(spark)
    writer = (
        rows.repartition(n_buckets, key)
        .write.options(**_PARQUET_OPTIONS)
        .bucketBy(n_buckets, key)
    )
    with _temp_directory(spark, "buckets") as temp_dir:
        try:
            with _shuffle_cleanup_enabled(spark):
                writer.saveAsTable(table_name, format="parquet", path=temp_dir)
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def store_result(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result in its own scratch path, so that it survives workspace cleanup."""
    return _write(rows, new_scratch_path(rows.sparkSession, purpose))


def _write(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def _temp_directory(spark: SparkSession, purpose: str) -> Iterator[str]:
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = get_filesystem_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which a materialized table never reuses."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
