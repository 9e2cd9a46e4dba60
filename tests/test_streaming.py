"""Test streaming jobs on out-of-order edge-case events, with duplicates across batches, a
restart before every batch and a crash after one. Results must match a sequential reference.
"""

import os
import random
import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from fleetledger import domain, schemas
from fleetledger.cli import main
from fleetledger.plans import activity
from fleetledger.plans.audit import audit_summary
from fleetledger.sources import csv_records, files
from fleetledger.streaming import checkins, ingest, live_tables
from fleetledger.streaming.job import read_parquet_stream
from tests.awkward import START, generate_edge_case_tables
from tests.support import to_arrow_table, collect_multiset, settings, table

TABLES = generate_edge_case_tables(seed=11)
FEED, CHANGES = "enrollment_feed", "asset_changes"

EVENTS = list({event["event_id"]: event for event in TABLES[FEED]}.values())
VALID_EVENTS = sorted(
    (
        event
        for event in EVENTS
        if event["event_time"] and event["serial_number"] is not None
    ),
    key=lambda event: (event["event_time"], event["event_id"]),
)
CHECKINS = [event for event in VALID_EVENTS if event["event_type"] == "checkin"]


def group_by_serial(events):
    grouped = defaultdict(list)
    for event in events:
        grouped[event["serial_number"]].append(event)
    return grouped.items()


def make_static_df(spark, name):
    return table(spark, schemas.TABLES[name], TABLES[name])


def write_input_file(base_dir, name, file_index, rows):
    (base_dir / name).mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(schemas.TABLES[name], rows),
        base_dir / name / f"{file_index}.parquet",
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_type, stream_names, *static_names):
        class CrashingJob(job_type):
            def process(self, batch, batch_id):
                super().process(batch, batch_id)
                raise OSError("power cut before the batch was acknowledged")

        def run_available_batches(job_class):
            job = job_class(
                spark,
                str(tmp_path / "job"),
                *(make_static_df(spark, n) for n in static_names),
            )
            inputs = (
                (str(tmp_path / name), schemas.TABLES[name]) for name in stream_names
            )
            job.catch_up(*(read_parquet_stream(spark, *source) for source in inputs))
            return job

        for batch_index in range(3):
            for name in stream_names:
                shuffled_rows = random.Random(5).sample(TABLES[name], len(TABLES[name]))
                write_input_file(
                    tmp_path, name, batch_index, shuffled_rows[batch_index::3]
                )
            if batch_index == 1:
                with pytest.raises(Exception, match="power cut"):
                    run_available_batches(CrashingJob)
            else:
                job = run_available_batches(job_type)
        return collect_multiset(job.result())

    return run_job


def count_batch_scans(spark, base_dir, job, stream_names):
    """Return how many times the job scans its input; Spark's numInputRows counts every scan."""
    for name in stream_names:
        write_input_file(base_dir, name, 0, TABLES[name])
    streams = [
        read_parquet_stream(spark, str(base_dir / name), schemas.TABLES[name])
        for name in stream_names
    ]
    query = job.start(*streams)
    query.awaitTermination()
    rows_read = sum(progress.numInputRows for progress in query.recentProgress)
    return rows_read / sum(len(TABLES[name]) for name in stream_names)


def reference_upsert(initial_rows, ordered_changes, key, is_delete):
    latest = {change[key]: change for change in ordered_changes}
    unchanged_rows = [row for row in initial_rows if row[key] not in latest]
    return unchanged_rows + [
        change for change in latest.values() if not is_delete(change)
    ]


def get_expected_enrollment():
    initial_rows = TABLES["master_enrollment"]
    return reference_upsert(
        initial_rows,
        VALID_EVENTS,
        "serial_number",
        lambda e: e["event_type"] == "unenroll",
    )


def test_feed_ingest_stores_each_event_exactly_once(run, tmp_path):
    counts = Counter(
        (
            event["received_at"].date(),
            "stored" if event in VALID_EVENTS else "quarantined",
        )
        for event in EVENTS
    )
    assert run(ingest.FeedIngest, [FEED]) == Counter(
        (*key, n) for key, n in counts.items()
    )
    assert (tmp_path / "job" / "events" / "received_date=2025-01-20").is_dir()


def test_hourly_counts(run):
    counts = defaultdict(lambda: [0, 0])
    for event in CHECKINS:
        is_late = event["received_at"] - event["event_time"] > timedelta(hours=24)
        counts[event["event_time"].replace(minute=0), event["os"]][is_late] += 1
    assert run(checkins.HourlyCheckins, [FEED]) == Counter(
        (*k, *n) for k, n in counts.items()
    )


def test_ghost_alerts(run, as_if_large):
    assets = TABLES["master_assets"]
    inactive_serials = {
        a["serial_number"]
        for a in assets
        if a["asset_status"] in domain.INACTIVE_STATUSES
    }
    assert run(checkins.GhostAlerts, [FEED], "master_assets") == Counter(
        (serial, events[0]["event_time"], events[-1]["event_time"], len(events))
        for serial, events in group_by_serial(CHECKINS)
        if serial in inactive_serials
    )


def test_user_swaps(run, at_any_size):
    assert run(checkins.UserSwaps, [FEED]) == Counter(
        (
            curr["event_id"],
            serial,
            curr["event_time"],
            prev["primary_user"],
            curr["primary_user"],
        )
        for serial, events in group_by_serial(
            e for e in CHECKINS if e["primary_user"] is not None
        )
        for prev, curr in pairwise(events)
        if prev["primary_user"] != curr["primary_user"]
    )


def run_user_swaps_job(spark, base_dir, *batches):
    """Run UserSwaps on batches of (event_id, minute, serial, user) and return the swaps."""
    for batch_index, batch in enumerate(batches):
        rows = [
            {"event_id": event_id, "event_type": "checkin", "received_at": START}
            | {"event_time": START + timedelta(minutes=minute)}
            | {"serial_number": serial, "primary_user": user}
            for event_id, minute, serial, user in batch
        ]
        write_input_file(base_dir, FEED, batch_index, rows)
        job = checkins.UserSwaps(spark, str(base_dir / "job"))
        job.catch_up(read_parquet_stream(spark, str(base_dir / FEED), schemas.FEED))
    return collect_multiset(
        job.result().select("event_id", "previous_user", "new_user")
    )


def test_user_swaps_handles_nulls_ties_and_empty_or_duplicate_batches(spark, tmp_path):
    first_batch = [
        (1, 0, "", "A"),
        (5, 9, "", "B"),
        (6, 5, "", None),
        (7, 0, None, "A"),
    ]
    late_batch = [(4, 9, "", "B"), (4, 9, "", "B"), (8, 1, None, "B"), (9, 20, "", "")]
    actual = run_user_swaps_job(
        spark, tmp_path, first_batch, [], first_batch, late_batch
    )
    assert actual == Counter([(4, "A", "B"), (9, "B", "")])


def test_user_swaps_plan_uses_single_scan_and_no_join(spark, tmp_path, monkeypatch):
    plans, original_write = [], files.write_marked

    def capture_plan_and_write(rows, *args, **options):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        original_write(rows, *args, **options)

    monkeypatch.setattr(files, "write_marked", capture_plan_and_write)
    assert run_user_swaps_job(
        spark, tmp_path, [(1, 0, "S", "A"), (2, 1, "S", "B")]
    ) == {(2, "A", "B"): 1}
    assert plans[-1].count("FileScan") == 1
    assert "Window" in plans[-1] and "Join" not in plans[-1]


def test_device_sessions(run, at_any_size):
    expected = Counter()
    for serial, events in group_by_serial(CHECKINS):
        sessions = []
        for event_time in (event["event_time"] for event in events):
            if not sessions or event_time - sessions[-1][-1] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event_time)
        expected.update((serial, times[0], times[-1], len(times)) for times in sessions)
    assert run(checkins.DeviceSessions, [FEED]) == expected


def test_lost_device_checkins(run, as_if_large):
    expected = {
        (
            r["change_id"],
            e["event_id"],
            e["serial_number"],
            r["changed_at"],
            e["event_time"],
        )
        + (e["primary_user"],)
        for r in TABLES[CHANGES]
        if r["asset_status"] == "Lost" and r["change_type"] != "delete"
        for e in CHECKINS
        if e["serial_number"] == r["serial_number"]
        and timedelta(0) < e["event_time"] - r["changed_at"] <= timedelta(hours=168)
    }
    assert expected
    assert run(checkins.LostDeviceCheckins, [CHANGES, FEED]) == Counter(expected)


def make_lost_device_change(change_id, hour, serial="S"):
    timestamp = START + timedelta(hours=hour)
    change = {
        "change_id": change_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "change_type": "update",
    }
    return change | {"serial_number": serial, "asset_status": "Lost"}


def make_checkin(event_id, hour, serial="S"):
    timestamp = START + timedelta(hours=hour)
    return (event_id, timestamp, timestamp, "checkin", serial)


def test_lost_device_matches_are_written_once_when_a_join_side_is_empty(
    spark, tmp_path
):
    batches = [
        ([], [make_checkin(1, 168), make_checkin(2, 1, None), make_checkin(3, 0)]),
        (
            [
                make_lost_device_change(1, 0),
                make_lost_device_change(1, 0),
                make_lost_device_change(2, 0, None),
            ],
            [],
        ),
        ([], []),
        (
            [make_lost_device_change(1, 0), make_lost_device_change(3, 2)],
            [make_checkin(1, 168), make_checkin(4, 3), make_checkin(5, 169)],
        ),
    ]
    for batch_index, batch in enumerate(batches):
        streams = []
        for name, rows in zip((CHANGES, FEED), batch):
            write_input_file(tmp_path, name, batch_index, rows)
            streams.append(
                read_parquet_stream(spark, str(tmp_path / name), schemas.TABLES[name])
            )
        job = checkins.LostDeviceCheckins(spark, str(tmp_path / "job"))
        job.catch_up(*streams)
    actual = collect_multiset(job.result().select("change_id", "event_id"))
    assert actual == Counter([(1, 1), (1, 4), (3, 1), (3, 4), (3, 5)])


def test_lost_device_checkins_uses_two_scans_and_one_prefiltered_join(
    spark, tmp_path, monkeypatch
):
    join_keys = []
    original_join = activity.checkins_after_loss

    def capture_serials_and_join(reports, candidates, **options):
        join_keys.append(
            [
                set(collect_multiset(df.select("serial_number")))
                for df in (reports, candidates)
            ]
        )
        return original_join(reports, candidates, **options)

    monkeypatch.setattr(activity, "checkins_after_loss", capture_serials_and_join)
    job = checkins.LostDeviceCheckins(spark, str(tmp_path / "job"))
    assert count_batch_scans(spark, tmp_path, job, [CHANGES, FEED]) == 2
    ((lost_serials, checkin_serials),) = join_keys
    assert checkin_serials and checkin_serials <= lost_serials


def test_live_enrollment(run):
    assert run(live_tables.LiveEnrollment, [FEED], "master_enrollment") == Counter(
        (*(row[name] for name in schemas.ENROLLMENT.names), row.get("event_time"))
        for row in get_expected_enrollment()
    )


def test_live_audit_summary(spark, run):
    changes = sorted(
        TABLES[CHANGES], key=lambda change: (change["changed_at"], change["change_id"])
    )
    initial_assets = TABLES["master_assets"]
    assets = reference_upsert(
        initial_assets,
        changes,
        "asset_id",
        lambda change: change["change_type"] == "delete",
    )
    expected_df = audit_summary(
        table(spark, schemas.ASSETS, assets),
        table(spark, schemas.ENROLLMENT, get_expected_enrollment()),
    )
    actual = run(
        live_tables.LiveAuditSummary,
        [CHANGES, FEED],
        "master_assets",
        "master_enrollment",
    )
    assert actual == collect_multiset(expected_df)


def test_live_audit_summary_scans_batch_only_for_merge(spark, tmp_path):
    initial_dfs = make_static_df(spark, "master_assets"), make_static_df(
        spark, "master_enrollment"
    )
    job = live_tables.LiveAuditSummary(spark, str(tmp_path / "job"), *initial_dfs)
    assert count_batch_scans(spark, tmp_path, job, [CHANGES, FEED]) == 2
    prepared_df = job.prepare(
        make_static_df(spark, CHANGES), make_static_df(spark, FEED)
    )
    assert not {"model_name", "os", "received_at"} & set(prepared_df.columns)


def test_landing_files_are_loaded_once_regardless_of_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 1_000)
    landing_dir = tmp_path / "down load"
    landing_dir.mkdir()
    # Synthetic records: a valid multiline one, and a malformed one with a 17th field.
    valid_record = 'A,"two\nlines"\n'
    malformed_record = "B" + "," * 16 + "\n"
    file_contents = {
        "small.csv": valid_record * 2 + malformed_record,
        "skipped.csv.old": valid_record,
        "large [1].csv": valid_record * 200 + malformed_record * 2,
        "header only.csv": "",
    }
    for name, content in file_contents.items():
        (landing_dir / name).write_text("asset_id,device_category\n" + content)
        job = ingest.DownloadIngest(spark, str(tmp_path / "job"))
        # The 1-byte limit fails the job if file listing ever reads a file's contents.
        with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
            job.catch_up(
                ingest.read_download_stream(
                    spark, str(landing_dir), f"{job.root}/copies"
                )
            )
    assert collect_multiset(job.result()) == Counter(
        [("small.csv", 2, 1), ("large [1].csv", 200, 2)]
    )


def test_brackets_in_file_name_do_not_duplicate_other_files(spark, tmp_path):
    (tmp_path / "download").mkdir()
    for name in ("a.csv", "b[1].csv"):
        (tmp_path / "download" / name).write_text("A,Laptop\n")
    job = ingest.DownloadIngest(spark, str(tmp_path / "job"))
    job.catch_up(
        ingest.read_download_stream(
            spark, str(tmp_path / "download"), f"{job.root}/copies"
        )
    )
    assert collect_multiset(job.result()) == Counter(
        [("a.csv", 1, 0), ("b[1].csv", 1, 0)]
    )


def backdate_file(path):
    a_month_ago = time.time() - timedelta(days=30).total_seconds()
    os.utime(path, (a_month_ago, a_month_ago))


def test_old_and_hidden_csv_files_are_each_loaded_once(spark, tmp_path):
    landing_dir = tmp_path / "download"
    landing_dir.mkdir()
    for file_names in (["new.csv", "_first.csv"], ["old.csv", ".old.csv"], []):
        for name in file_names:
            (landing_dir / name).write_text("A,Laptop\n")
            if "old" in name:
                backdate_file(landing_dir / name)
        job = ingest.DownloadIngest(spark, str(tmp_path / "job"))
        job.catch_up(
            ingest.read_download_stream(spark, str(landing_dir), f"{job.root}/copies")
        )
    assert collect_multiset(job.result()) == Counter(
        (name, 1, 0) for name in os.listdir(landing_dir)
    )


def test_backfilled_event_file_is_loaded_once(spark, tmp_path):
    feed_dir = tmp_path / FEED
    feed_dir.mkdir()
    for event_id in (1, 2, None):
        if event_id:
            event_table = to_arrow_table(
                schemas.FEED, [(event_id, START, START, "checkin", "S")]
            )
            pq.write_table(event_table, feed_dir / f"{event_id}.parquet")
        if event_id == 2:
            backdate_file(feed_dir / "2.parquet")
        job = ingest.FeedIngest(spark, str(tmp_path / "job"))
        job.catch_up(read_parquet_stream(spark, str(feed_dir), schemas.FEED))
    assert collect_multiset(job.events.read().select("event_id")) == {(1,): 1, (2,): 1}


def test_late_checkin_merges_two_sessions_via_cli(spark, tmp_path):
    def make_checkin_at(minutes):
        timestamp = START + timedelta(minutes=minutes)
        return (minutes, timestamp, timestamp, "checkin", "S")

    for batch_index, rows in enumerate(
        [[make_checkin_at(0), make_checkin_at(60)], [], [make_checkin_at(30)]]
    ):
        write_input_file(tmp_path, FEED, batch_index, rows)
        main(
            [
                "stream",
                "sessions",
                f"--state={tmp_path}/job",
                f"--feed={tmp_path}/{FEED}",
            ]
        )
    sessions_df = checkins.DeviceSessions(spark, f"{tmp_path}/job").result()
    assert collect_multiset(sessions_df) == {
        ("S", START, START + timedelta(hours=1), 3): 1
    }
