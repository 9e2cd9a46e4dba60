from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.operators import skew
from fleetledger.plans import audit
from fleetledger.plans.incremental import IncrementalAudit, AssetRegisterTable
from fleetledger.queries.audit import audit_sql
from fleetledger.queries.changes import ASSET_UPSERT_SQL
from fleetledger.sources import batch_tables, clustering, sieve
from fleetledger.sources.batch_tables import AppendLog, CountedTable, EventLog
from fleetledger.sources.clustering import Near
from fleetledger.sources.tables import read_tables
from tests.support import assert_matches_sql, collect_multiset, settings, table

AUDIT_AFTER_CHANGES_SQL = (
    f"SELECT * EXCLUDE (a, e) FROM ({audit_sql(f'({ASSET_UPSERT_SQL})')})"
)


def test_counted_table_handles_replays_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGE_WIDTH", 3)
    counts = CountedTable(spark, str(tmp_path), StructType.fromDDL("k string"))
    for batch_id in (0, 1, 1, 2, 3, 0, 4, 5, 6, 7, 8, 9):
        rows = [("kept", 1), (None, 1 if batch_id % 2 == 0 else -1)]
        counts.add(table(spark, counts.schema, rows), batch_id)
    assert collect_multiset(counts.read()) == {("kept", 10): 1}
    assert collect_multiset(counts.read(before=5)) == {("kept", 5): 1, (None, 1): 1}
    assert len({path.rsplit("/", 1)[0] for path in counts.read().inputFiles()}) == 2


def test_lookup_by_either_clustering_key_scans_under_10_percent(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id AS tag", "-id AS serial"
    )
    schema = df.schema.toNullable()
    agg_table = batch_tables.AggregateTable(
        spark, str(tmp_path), schema, clustered_by=df.columns
    )
    agg_table.add(df, batch_id=0)
    for key in df.columns:
        result = agg_table.read(near=Near.values_of(df.where("tag = 7"), key))
        assert (7, -7) in result.collect()
        scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 5_000
    monkeypatch.setattr(clustering, "MOST_BUCKETS_LISTED", 3)
    for bucket_filter in (None, Near.values_of(df, "serial")):
        assert agg_table.read(near=bucket_filter).count() == 50_000


def test_bucket_pruning_still_reads_unbucketed_batches(spark, tmp_path):
    schema = StructType.fromDDL("k string")
    plain, clustered = (
        CountedTable(spark, str(tmp_path), schema, *keys) for keys in ([], ["k"])
    )
    df = table(spark, plain.schema, [(None, 1)])
    plain.add(df, batch_id=0)
    clustered.add(df, batch_id=1)
    assert collect_multiset(clustered.read(near=Near.values_of(df, "k"))) == {
        (None, 2): 1
    }


def test_batches_are_discovered_when_success_markers_are_disabled(spark, tmp_path):
    counts = CountedTable(spark, str(tmp_path), StructType.fromDDL("k string"))
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        counts.add(table(spark, counts.schema, [("a", 1)]), batch_id=0)
    assert collect_multiset(counts.read()) == {("a", 1): 1}


def test_append_log_replay_is_idempotent(spark, tmp_path):
    log = AppendLog(
        spark, str(tmp_path / "log"), StructType.fromDDL("n int, day int"), ["day"]
    )
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.add(table(spark, log.schema, [(batch_id, 7)]), batch_id)
    assert collect_multiset(log.read()) == Counter([(0, 7), (1, 7)])


def test_event_log_deduplicates_events_and_prunes_old_batches(spark, tmp_path):
    def make_events(*ids):
        timestamp = F.timestamp_micros("id")
        return table(spark, "id bigint", zip(ids)).withColumns(
            {"at": timestamp, "received_at": timestamp}
        )

    log = EventLog(spark, str(tmp_path), make_events().schema, "id", "at")
    batches = [
        (0, [1, 1, 2], [1, 2]),
        (1, [9], [9]),
        (2, [1, 3], [3]),
        (2, [1, 3], [3]),
    ]
    for batch_id, input_ids, new_ids in batches:
        assert collect_multiset(
            log.admit(make_events(*input_ids), batch_id).rows
        ) == collect_multiset(make_events(*new_ids))
    assert log.admit(make_events(), 3) is None
    assert collect_multiset(log.read(since=2)) == collect_multiset(make_events(2, 3, 9))
    assert collect_multiset(log.read(since=2, before=2)) == collect_multiset(
        make_events(2, 9)
    )
    assert all("/1_" in path for path in log.read(since=4).inputFiles())


def test_merge_handles_out_of_order_and_replayed_changes(spark, tmp_path, awkward_dir):
    assets, changes = read_tables(spark, awkward_dir, "master_assets", "asset_changes")
    register = AssetRegisterTable(spark, str(tmp_path))
    register.create(assets)
    is_recent = F.col("changed_at") > "2025-01-25"
    for batch in (
        changes.where(is_recent),
        changes.where(~is_recent),
        changes.where(~is_recent),
    ):
        register.merge(batch)
    assert_matches_sql(register.read(), awkward_dir, ASSET_UPSERT_SQL)


def test_failed_merge_leaves_register_unchanged(spark, tmp_path, awkward_dir):
    assets, changes = read_tables(spark, awkward_dir, "master_assets", "asset_changes")
    register = AssetRegisterTable(spark, str(tmp_path))
    register.create(assets)
    with pytest.raises(PySparkException):
        register.merge(
            changes.withColumn("campus", F.coalesce("campus", F.raise_error("stop")))
        )
    assert collect_multiset(register.read()) == collect_multiset(assets)


def test_incremental_audit_resumes_after_partially_applied_batch(
    spark, tmp_path, awkward_dir, at_any_size
):
    assets, enrollment, changes = read_tables(
        spark, awkward_dir, "master_assets", "master_enrollment", "asset_changes"
    )
    batches = [changes.where(F.col("change_id") % 2 == parity) for parity in (0, 1)]
    interrupted = IncrementalAudit(spark, str(tmp_path))
    interrupted.create(assets, enrollment)
    interrupted.apply(0, batches[0])
    interrupted.register.merge(batches[1], batch_id=1)

    resumed = IncrementalAudit(spark, str(tmp_path))
    resumed.create(assets, enrollment)
    for batch_id, batch in enumerate(batches):
        resumed.apply(batch_id, batch)
    assert_matches_sql(resumed.read(), awkward_dir, AUDIT_AFTER_CHANGES_SQL)


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_tables(
    spark, tmp_path, monkeypatch
):
    def make_devices(count, user):
        return spark.range(0, count, numPartitions=2).selectExpr(
            "string(id) AS asset_id",
            "md5(string(id)) AS serial_number",
            "'In_Use' AS asset_status",
            "'Laptop' AS device_category",
            f"'{user}' AS assigned_to_id",
            f"'{user}' AS primary_user",
        )

    def list_shuffle_files():
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/*.data")
        }

    timestamp = F.timestamp_seconds(F.lit(1))
    record_id = F.col("asset_id").cast("bigint")
    changes = make_devices(50, "NV-2").withColumns(
        {
            "changed_at": timestamp,
            "change_id": record_id,
            "change_type": F.lit("update"),
        }
    )
    events = make_devices(20, "NV-2").withColumns(
        {"event_time": timestamp, "event_id": record_id, "event_type": F.lit("checkin")}
    )
    incremental_audit = IncrementalAudit(spark, str(tmp_path))
    incremental_audit.create(make_devices(20_000, "NV-1"), make_devices(20_000, "NV-1"))
    monkeypatch.setattr(clustering, "MOST_BUCKETS_LISTED", 3)
    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        incremental_audit.apply(0, changes, events)
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    # Shuffling just the serial numbers of one stored table would take 640,000 bytes.
    assert shuffle_bytes < 200_000
    status_counts = incremental_audit.read().groupBy("audit_status").count()
    assert dict(status_counts.collect()) == {audit.HEALTHY: 19_970, audit.MISMATCH: 30}


def test_bloom_filter_has_bounded_size_and_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", clustering.BUCKETS)
    df = spark.range(400_000).selectExpr("id", "string(nullif(id, 0)) AS k")
    bloom_filter = sieve.Sieve.values_of(df.where("id < 200000"), "k")
    assert bloom_filter.words.count() <= sieve.WORDS
    match_counts = dict(
        bloom_filter(df).groupBy(F.col("id") < 200_000).count().collect()
    )
    assert match_counts[True] == 200_000
    assert match_counts[False] < 2_000


def test_bloom_filter_false_positives_do_not_affect_audit(
    spark, tmp_path, awkward_dir, monkeypatch
):
    for module, name in ((clustering, "BUCKETS"), (sieve, "BUCKETS"), (sieve, "WORDS")):
        monkeypatch.setattr(module, name, 1)
    monkeypatch.setattr(sieve, "_BIT_FIELDS", (59,))
    assets, enrollment, changes = read_tables(
        spark, awkward_dir, "master_assets", "master_enrollment", "asset_changes"
    )
    incremental_audit = IncrementalAudit(spark, str(tmp_path))
    is_late = F.col("change_id") % 16 == 0
    incremental_audit.create(assets, enrollment)
    for batch_id, batch in enumerate((changes.where(~is_late), changes.where(is_late))):
        incremental_audit.apply(batch_id, batch)
    assert_matches_sql(incremental_audit.read(), awkward_dir, AUDIT_AFTER_CHANGES_SQL)


@pytest.mark.parametrize("count", [0, 5, 5_000])
def test_bloom_filter_reports_key_buckets(spark, count):
    df = spark.range(count).selectExpr("string(nullif(id, 0)) AS k")
    actual = sieve.Sieve.values_of(df, "k").near
    expected = Near.values_of(df, "k")
    if count > clustering.MOST_BUCKETS_LISTED:
        assert actual.buckets is expected.buckets is None
    else:
        assert sorted(actual.buckets) == sorted(expected.buckets)


def test_incremental_audit_handles_compacted_empty_and_duplicate_batches(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGE_WIDTH", 2)
    assets, enrollment, changes = read_tables(
        spark, awkward_dir, "master_assets", "master_enrollment", "asset_changes"
    )
    even, odd, empty = (
        changes.where(F.col("change_id") % 2 == remainder) for remainder in range(3)
    )
    incremental_audit = IncrementalAudit(spark, str(tmp_path))
    incremental_audit.create(assets, enrollment)
    for batch_id, batch in enumerate((even, odd.union(even), empty)):
        incremental_audit.apply(batch_id, batch)
    assert_matches_sql(incremental_audit.read(), awkward_dir, AUDIT_AFTER_CHANGES_SQL)


def test_skewed_keys_from_counts_map_to_correct_buckets(spark):
    skewed_rows = [(key, skew.HEAVY_KEY_ROWS) for key in (None, "", "a", "b", "c")]
    key_counts = table(
        spark, "k string, n bigint", [*skewed_rows, ("d", skew.HEAVY_KEY_ROWS - 1)]
    )
    skewed_keys = skew.skewed_keys_from_counts(key_counts, "k", "n")
    skewed_df = key_counts.where(skewed_keys.holds(["k"]))
    assert collect_multiset(skewed_df) == Counter(skewed_rows)
    expected = sorted(Near.values_of(skewed_df, "k").buckets)
    assert Near.hashes_of(skewed_keys.slices_by_hash, "k").buckets == expected
