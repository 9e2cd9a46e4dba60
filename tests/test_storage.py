import uuid
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetledger.sources import scratch
from fleetledger.sources.jdbc import SETTINGS_PREFIX, SqlDatabase
from fleetledger.sources.warehouse import Warehouse
from tests.support import collect_multiset, settings, table

OLD_ROWS = [("a", 1), ("a", 1), (None, None)]
NEW_ROWS = [("", 2), (" é ", 3), (None, None)]


@pytest.fixture
def old(spark):
    return table(spark, "t string, n int", OLD_ROWS)


@pytest.fixture
def new(spark):
    return table(spark, "t string, n int", NEW_ROWS).select("n", "t")


@pytest.fixture
def warehouse(spark, tmp_path, old):
    store = Warehouse(spark, str(tmp_path / "the warehouse"))
    store.replace("base", old)
    store.publish_projection("typed", "base", ["upper(t) AS t", "n"])
    store.publish("summed", f"SELECT sum(n) AS n FROM {store.name('typed')}")
    return store


@pytest.fixture
def database(spark):
    jdbc_conf = {
        f"{SETTINGS_PREFIX}url": f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true",
        f"{SETTINGS_PREFIX}connections": "3",
    }
    with settings(spark, jdbc_conf):
        return SqlDatabase.from_settings(spark)


def read_sum(warehouse):
    return warehouse.read("summed").first().n


def test_replace_refreshes_views_and_keeps_snapshot_for_existing_readers(
    warehouse, new
):
    snapshot_df = warehouse.read("base")
    assert read_sum(warehouse) == 2
    for _ in range(2):
        warehouse.replace("base", new)
    assert collect_multiset(warehouse.read("base")) == Counter(NEW_ROWS)
    assert read_sum(warehouse) == 5
    assert collect_multiset(snapshot_df) == Counter(OLD_ROWS)
    assert [path[-1] for path in warehouse.superseded("base")] == ["1", "2"]


def test_append_matches_columns_by_name(warehouse, new):
    warehouse.append("base", new)
    assert collect_multiset(warehouse.read("base")) == Counter(OLD_ROWS + NEW_ROWS)
    assert read_sum(warehouse) == 7


def test_replace_rejects_schema_mismatch(warehouse, new):
    with pytest.raises(ValueError, match="differ in extra"):
        warehouse.replace("base", new.withColumn("extra", F.lit(1)))


def test_failed_update_leaves_table_unchanged(warehouse, new):
    with pytest.raises(PySparkException):
        warehouse.update(
            "base", "n", F.when(F.isnull("t"), F.raise_error("stop")).otherwise(9)
        )
    assert collect_multiset(warehouse.read("base")) == Counter(OLD_ROWS)
    assert warehouse.superseded("base") == []
    warehouse.replace("base", new)
    assert read_sum(warehouse) == 5


def test_update_on_view_modifies_base_table(warehouse):
    warehouse.update("typed", "n", F.lit(4))
    assert collect_multiset(warehouse.read("base")) == Counter(
        (text, 4) for text, _ in OLD_ROWS
    )
    assert read_sum(warehouse) == 12


@pytest.mark.parametrize(("view", "name"), [("typed", "t"), ("summed", "n")])
def test_update_rejects_computed_column(warehouse, view, name):
    with pytest.raises(ValueError, match="does not pass"):
        warehouse.update(view, name, F.lit(None))


def test_republishing_keeps_dependent_views_valid(warehouse):
    warehouse.publish_projection("typed", "base", ["t", "n * 10 AS n"])
    assert read_sum(warehouse) == 20


def test_tables_are_recovered_after_catalog_loss(spark, warehouse, new):
    warehouse.replace("base", new)
    reopened = Warehouse(spark, warehouse.root, database=f"fresh_{uuid.uuid4().hex}")
    assert collect_multiset(reopened.read("base")) == Counter(NEW_ROWS)


def test_jdbc_table_is_truncated_reloaded_and_read_in_parallel(database, old, new):
    database.replace("staged", old)
    database.replace("staged", new)
    stored_df = database.read("staged")
    # Keeping the first load's column order shows that the table was truncated, not dropped.
    assert stored_df.columns == old.columns
    assert stored_df.rdd.getNumPartitions() == 3
    assert collect_multiset(stored_df) == Counter(NEW_ROWS)


def test_existing_jdbc_table_keeps_schema_and_survives_failed_loads(
    spark, database, old, new
):
    old.write.format("jdbc").options(**database.options).save(dbtable="theirs")
    database.replace("theirs", new)
    with pytest.raises(ValueError, match="differ in extra"):
        database.replace("theirs", old.withColumn("extra", F.lit(1)))
    with pytest.raises(PySparkException, match="stop"):
        database.replace(
            "theirs", old.withColumn("t", F.coalesce("t", F.raise_error("stop")))
        )
    stored_df = (
        spark.read.format("jdbc").options(**database.options).load(dbtable="theirs")
    )
    assert stored_df.columns == old.columns
    assert collect_multiset(stored_df) == Counter(NEW_ROWS)


def test_jdbc_load_is_rerun_when_task_retry_writes_duplicates(
    database, old, monkeypatch
):
    original_write = SqlDatabase._write
    pending_duplicates = [old.limit(1)]

    def write_with_task_retry(self, name, rows, mode, sliced):
        original_write(
            self,
            name,
            rows.union(pending_duplicates.pop()) if pending_duplicates else rows,
            mode,
            sliced,
        )

    monkeypatch.setattr(SqlDatabase, "_write", write_with_task_retry)
    database.replace("staged", old)
    assert collect_multiset(database.read("staged")) == Counter(OLD_ROWS)


def test_partitioned_jdbc_query_returns_all_rows(database, old, new):
    for df in (old, new):
        database.append("plain", df, sliced=False)
    for partition_column in (None, "n"):
        assert collect_multiset(
            database.read_query("SELECT * FROM plain", partition_column)
        ) == Counter(OLD_ROWS + NEW_ROWS)


def test_database_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        SqlDatabase.from_settings(spark)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(session, "work").startswith("hdfs:///shared/work-")
