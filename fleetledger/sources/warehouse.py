"""Staging tables and views in Spark's catalog, with atomic reloads.

Overwriting a Parquet table deletes its rows before the new ones exist, so a reload writes a new
versioned directory and then updates the table location. Views resolve the table by name and keep
working, and in-flight queries finish on the old directory. This module never deletes data:
:meth:`Warehouse.superseded` lists the directories that a retention job may remove.
"""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from fleetledger.functions.text import quote_name, quote_text
from fleetledger.session import run_concurrently
from fleetledger.sources import files
from fleetledger.sources.scratch import new_scratch_path
from fleetledger.sources.store import conform_to_schema

_LOAD_PATTERN = "load-*"


class Warehouse:
    """A catalog database whose tables are stored under ``root``.

    Reopening it registers the existing tables again if the catalog did not outlive the session.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = (
            database or f"fleet_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(self.database)} "
            f"LOCATION {quote_text(self.root)}"
        )
        success_markers = files.glob(
            spark, self.root, f"*/{_LOAD_PATTERN}/{files.SUCCESS_MARKER}"
        )
        for table, latest_load in dict(
            marker.split("/")[:2] for marker in success_markers
        ).items():
            if not self.exists(table):
                spark.catalog.createTable(
                    self.name(table), f"{self.root}/{table}/{latest_load}", "parquet"
                )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def name(self, relation: str) -> str:
        """Return the relation's quoted, database-qualified name for use in SQL."""
        return f"{quote_name(self.database)}.{quote_name(relation)}"

    def exists(self, relation: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.name(relation))

    def read(self, relation: str) -> DataFrame:
        """Return the current rows of a table or view."""
        return self.spark.table(self.name(relation))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite or create a table. Columns missing from ``df`` are kept and set to null."""
        loads = self._loads(table)
        version = int(loads[-1].removeprefix("load-")) + 1 if loads else 1
        load_dir = f"{self.root}/{table}/load-{version:08d}"
        if self.exists(table):
            files.write_marked(
                conform_to_schema(df, table, self.read(table).schema, may_lack=True),
                load_dir,
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} SET LOCATION {quote_text(load_dir)}"
            )
        else:
            files.write_marked(df, load_dir)
            self.spark.catalog.createTable(
                self.name(table), load_dir, "parquet", df.schema
            )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *entry) for entry in tables.items())
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name, or create the table if it does not exist."""
        if self.exists(table):
            conformed = conform_to_schema(
                df, table, self.read(table).schema, may_lack=False
            )
            conformed.write.insertInto(self.name(table))
        else:
            self.replace(table, df)

    def update(self, relation: str, column_name: str, value: Column) -> None:
        """Set a column on every row of a table, or of an updatable view's base table.

        ``value`` is evaluated against the table's own columns.
        """
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name(relation)}").collect()
        )
        table = properties.get("base_table", relation)
        if "updatable" in properties and column_name not in properties[
            "updatable"
        ].split(","):
            raise ValueError(
                f"View {relation} does not pass {column_name} through from a table"
            )
        self.replace(table, self.read(table).withColumn(column_name, value))

    def publish(self, view: str, query: str) -> None:
        """Create or replace a read-only view. Dependent views remain usable."""
        self._create_view(view, query, updatable="")

    def publish_projection(
        self, view: str, table: str, expressions: Sequence[str]
    ) -> None:
        """Create or replace a single-table view whose pass-through columns are updatable."""
        passthrough_columns = [
            name for name in self.read(table).columns if name in expressions
        ]
        query = f"SELECT {', '.join(expressions)} FROM {self.name(table)}"
        self._create_view(
            view, query, updatable=",".join(passthrough_columns), base_table=table
        )

    def superseded(self, table: str) -> list[str]:
        """List the load directories older than the table's current location."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name(table)}"
        ).collect()
        location = {row.col_name: row.data_type for row in details}["Location"]
        current_load = location.rsplit("/", 1)[-1]
        return [
            f"{self.root}/{table}/{load}"
            for load in self._loads(table)
            if load < current_load
        ]

    def _loads(self, table: str) -> list[str]:
        return files.glob(self.spark, f"{self.root}/{table}", _LOAD_PATTERN)

    def _create_view(self, view: str, query: str, **properties: str) -> None:
        properties_sql = ", ".join(
            f"{key} = {quote_text(value)}" for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(view)} TBLPROPERTIES ({properties_sql}) AS {query}"
        )
