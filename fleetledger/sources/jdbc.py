"""Read and write staging tables in an external SQL database over JDBC."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.text import column
from fleetledger.operators.skew import row_salt
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import conform_to_schema

SETTINGS_PREFIX = "spark.fleetledger.jdbc."

# The staging tables have no numeric key to partition reads on, so one is added at load time.
SLICE_COLUMN = "load_slice"
NUM_SLICES = 4_096
MAX_LOAD_ATTEMPTS = 3

# Matches the "table not found" error messages of different databases.
_MISSING_TABLE_PATTERN = re.compile(
    r"does(n't| not) exist|not found|no such table|invalid object name"
)


@dataclass(frozen=True)
class SqlDatabase:
    """A SQL database accessed over JDBC.

    ``options`` are Spark's JDBC options, such as ``url``, ``user`` and ``password``.
    ``connections`` is the maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> "SqlDatabase":
        """Create an instance from the session's ``spark.fleetledger.jdbc.*`` settings."""
        options = {"url": default_url} | {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if not options["url"]:
            raise ValueError(f"Set {SETTINGS_PREFIX}url to the database's JDBC address")
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, options, connections)

    def append(self, table: str, df: DataFrame, *, sliced: bool = True) -> None:
        """Append rows by column name, or create the table, with ``load_slice`` if ``sliced``.

        Unlike :meth:`replace`, this cannot recover from duplicates written by a retried task.
        """
        df, sliced = self._fit(table, df, sliced, may_lack=False)
        self._write(table, df, "append", sliced)

    def replace(self, table: str, df: DataFrame, *, sliced: bool = True) -> None:
        """Truncate and reload the table, preserving its schema, views and grants.

        The rows are conformed to the table schema and materialized before the truncate.
        A task lost just after committing is retried and writes duplicates, so the row count
        is verified after the load, and the load is retried on a mismatch.
        """
        df, sliced = self._fit(table, df, sliced, may_lack=True)
        df = materialize(df)
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(table, df, "overwrite", sliced)
            (actual_count,) = self.read_query(
                f"SELECT COUNT(*) AS stored_rows FROM {table}"
            ).first()
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows after loading {expected_count}"
        )

    def read(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table or view in parallel over multiple connections.

        The read is partitioned on ``partition_col``, a numeric or date column, falling back
        to ``load_slice``. A relation with neither is read over a single connection.
        """
        reader = self._reader(table)
        df = reader.load()
        if partition_col is not None:
            lower, upper = df.agg(
                F.min(column(partition_col)), F.max(column(partition_col))
            ).first()
        elif SLICE_COLUMN in df.columns:
            partition_col = SLICE_COLUMN
            lower = 0
            upper = NUM_SLICES
        else:
            return df
        if lower is not None:
            df = reader.load(
                partitionColumn=partition_col,
                lowerBound=str(lower),
                upperBound=str(upper),
                numPartitions=self.connections,
            )
        return df.drop(SLICE_COLUMN)

    def read_query(self, query: str, partition_col: str | None = None) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect."""
        return self.read(f"({query}) query_result", partition_col)

    def _reader(self, table: str) -> DataFrameReader:
        # Disable predicate pushdown because the database may ignore case or trailing spaces.
        defaults = {"fetchsize": "10000", "pushDownPredicate": "false"}
        return self.spark.read.format("jdbc").options(
            **{**defaults, **self.options}, dbtable=table
        )

    def _fit(
        self, table: str, df: DataFrame, sliced: bool, *, may_lack: bool
    ) -> tuple[DataFrame, bool]:
        """Return ``df`` conformed to the table, if it exists, and whether to add ``load_slice``."""
        try:
            target_df = self._reader(table).load()
        except (Py4JJavaError, PySparkException) as error:
            if not _MISSING_TABLE_PATTERN.search(str(error).lower()):
                raise
            return df, sliced
        schema = target_df.drop(SLICE_COLUMN).schema
        return conform_to_schema(df, table, schema, may_lack=may_lack), len(
            schema
        ) < len(target_df.columns)

    def _write(self, table: str, df: DataFrame, mode: str, sliced: bool) -> None:
        if sliced:
            df = df.withColumn(SLICE_COLUMN, F.pmod(row_salt(), NUM_SLICES).cast("int"))
        df.write.format("jdbc").options(**{"batchsize": "10000", **self.options}).save(
            mode=mode, dbtable=table, truncate=True, numPartitions=self.connections
        )
