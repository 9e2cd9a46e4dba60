"""Test each report's tie-breaking and date boundaries against hand-computed results."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException

from fleetledger import schemas
from fleetledger.functions.dates import date_sql
from fleetledger.operators import sketches
from fleetledger.plans.audit import HEALTHY, MISMATCH, MISSING, UNKNOWN
from fleetledger.plans.backfill import TREND_TABLE, AuditHistory
from fleetledger.queries import audit, changes, finance, hygiene, validation
from fleetledger.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.support import collect_multiset, get_executed_plan, table


def utc_timestamp(month, day, hour=0):
    return datetime(2025, month, day, hour, tzinfo=UTC)


def asset(serial, owner="NV-1", status="In_Use", **more):
    id_fields = {"asset_id": serial, "serial_number": serial, "assigned_to_id": owner}
    return {**id_fields, "asset_status": status, "device_category": "Laptop", **more}


def make_change(change_id, changed_at, change_type="update", **asset_fields):
    timestamps = {"changed_at": changed_at, "received_at": changed_at}
    return {
        "change_id": change_id,
        "change_type": change_type,
        **timestamps,
        **asset("A", **asset_fields),
    }


def make_checkin(event_id, serial, event_time, user="NV-1"):
    return (event_id, event_time, event_time, "checkin", serial, user)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_asset_history_keeps_last_change_per_timestamp_and_reopens_after_delete(run):
    change_rows = [
        make_change(1, utc_timestamp(1, 1), "insert"),
        make_change(2, utc_timestamp(1, 2)),
        make_change(4, utc_timestamp(1, 3), owner="NV-2"),
        make_change(3, utc_timestamp(1, 3), owner="NV-3"),
        make_change(5, utc_timestamp(1, 4), "delete"),
        make_change(6, utc_timestamp(1, 6), "insert", owner="NV-2"),
    ]
    history_df = run(changes.asset_history, asset_changes=change_rows * 2)
    assert collect_multiset(
        history_df.select("version_no", "assigned_to_id", "valid_from", "valid_to")
    ) == Counter(
        [
            (1, "NV-1", utc_timestamp(1, 1), utc_timestamp(1, 3)),
            (2, "NV-2", utc_timestamp(1, 3), utc_timestamp(1, 4)),
        ]
        + [(3, "NV-2", utc_timestamp(1, 6), None)]
    )


def test_checkin_audit_uses_asset_version_as_of_event_time(run):
    verdicts_df = run(
        changes.checkin_point_in_time_audit,
        master_assets=[asset("A")],
        asset_changes=[
            make_change(2, utc_timestamp(1, 5), owner="NV-2"),
            make_change(1, utc_timestamp(1, 5), status="Lost"),
            make_change(3, utc_timestamp(1, 7), status="Lost"),
        ],
        enrollment_feed=[
            make_checkin(day, "A", utc_timestamp(1, day)) for day in (4, 5, 5, 8)
        ]
        + [make_checkin(9, "B", utc_timestamp(1, 9))],
    )
    assert collect_multiset(
        verdicts_df.select("event_id", "change_id", "verdict")
    ) == Counter(
        [(4, None, "ok"), (5, 2, "mismatch"), (8, 3, "ghost"), (9, None, "unknown")]
    )


def test_recurring_finding_has_two_lifetimes(run):
    user_by_time = {
        utc_timestamp(1, 3): "NV-2",
        utc_timestamp(1, 5): "NV-1",
        utc_timestamp(1, 9): "NV-2",
        utc_timestamp(1, 9, 23): "NV-1",
    }
    user_by_time |= {utc_timestamp(2, 27): None, utc_timestamp(3, 1): "NV-1"}
    lifetimes_df = run(
        changes.finding_lifetimes,
        master_assets=[asset("A")],
        enrollment_feed=[
            make_checkin(n, "A", *checkin)
            for n, checkin in enumerate(user_by_time.items())
        ],
    )
    assert collect_multiset(lifetimes_df.drop("serial_number")) == {
        (MISSING, date(2025, 1, 1), date(2025, 1, 3), 2): 1,
        (MISMATCH, date(2025, 1, 3), date(2025, 1, 5), 2): 1,
        (MISMATCH, date(2025, 2, 27), None, 2): 1,
    }


def test_backfill_overwrites_only_its_date_range(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    empty_dfs = [
        table(spark, schema, [])
        for schema in (schemas.ENROLLMENT, schemas.CHANGES, schemas.FEED)
    ]
    for serials, start_day, end_day in (("A", 1, 4), ("AB", 2, 2), ("", 3, 3)):
        assets_df = table(spark, schemas.ASSETS, map(asset, serials))
        date_range = date(2025, 1, start_day), date(2025, 1, end_day)
        AuditHistory.replay(assets_df, *empty_dfs, *date_range).store_counts(warehouse)
    assert collect_multiset(warehouse.read(TREND_TABLE)) == Counter(
        (date(2025, 1, day), MISSING, count) for day, count in ((1, 1), (2, 2), (4, 1))
    )


SNAPSHOT_TABLES = {
    "master_assets": [asset("A"), asset("B"), asset("C")],
    "prior_enrollment": [
        {"serial_number": serial, "primary_user": "NV-1"} for serial in "ABC"
    ],
    "master_enrollment": [
        ("A", "NV-1"),
        ("A", "NV-1"),
        ("B", "NV-1"),
        ("B", None),
        ("D", None),
    ],
}


def test_serial_with_two_labels_produces_two_transitions(run):
    assert collect_multiset(run(audit.audit_transitions, **SNAPSHOT_TABLES)) == Counter(
        [
            (HEALTHY, HEALTHY, 2),
            (HEALTHY, MISMATCH, 1),
            (HEALTHY, MISSING, 1),
            (None, UNKNOWN, 1),
        ]
    )


def test_snapshot_diff_ignores_duplicate_rows(run):
    assert collect_multiset(
        run(audit.enrollment_snapshot_diff, **SNAPSHOT_TABLES)
    ) == Counter([("B", "changed", 1, 2), ("C", "removed", 1, 0), ("D", "added", 0, 1)])


def test_book_value_uses_straight_line_depreciation_floored_at_zero(run):
    asset_row = asset(
        "A", purchase_date="2027-12-31", purchase_price_usd=80.0, depreciation_rate=0.5
    )
    schedule_df = run(finance.book_value_schedule, master_assets=[asset_row, asset_row])
    assert collect_multiset(
        schedule_df.select("book_year", "asset_count", "book_value")
    ) == Counter([(2027, 2, 160.0), (2028, 2, 80.0), (2029, 2, 0.0), (2030, 2, 0.0)])


def test_overdue_replacements_are_assigned_to_first_quarter(run):
    cost_by_eol_date = {
        "2019-06-01": 1.0,
        "2025-03-31": 10.0,
        "2025-04-01": None,
        "2025-02-30": 100.0,
    }
    assets = [
        asset(day, eol_date=day, replacement_cost=cost)
        for day, cost in cost_by_eol_date.items()
    ]
    assert collect_multiset(
        run(finance.replacement_forecast, master_assets=assets).drop("campus")
    ) == Counter([(date(2025, 1, 1), 2, 11.0, 11.0), (date(2025, 4, 1), 1, 0.0, 11.0)])


def test_warranty_end_date_is_inclusive(run):
    assets = [
        asset("A", purchase_date="2019-12-31", warranty_end_date="2020-01-02"),
        asset("B", purchase_date="2020-01-02", warranty_end_date="2020-01-01"),
    ]
    daily_df = run(finance.daily_fleet_size, master_assets=assets).where(
        "calendar_date < '2020-01-04'"
    )
    assert [row[1:] for row in sorted(collect_multiset(daily_df))] == [
        (0, 1, 1),
        (1, 2, 1),
        (0, 2, 0),
    ]


def test_device_is_stale_after_more_than_30_days_without_checkin(run):
    checkin_times = {
        "A": utc_timestamp(1, 30),
        "B": utc_timestamp(1, 29, 23),
        "C": utc_timestamp(3, 1),
    }
    stale_df = run(
        hygiene.stale_devices,
        master_enrollment=list(zip("ABC")),
        enrollment_feed=[
            make_checkin(n, *checkin) for n, checkin in enumerate(checkin_times.items())
        ],
    )
    assert collect_multiset(stale_df) == Counter(
        [("B", utc_timestamp(1, 29, 23), 31), ("C", None, None)]
    )


def test_end_of_support_date_is_inclusive(run):
    assets = [asset("A", eos_date="2024-12-31"), asset("B", eos_date="2025-01-01")]
    unsupported_df = run(
        hygiene.unsupported_devices,
        master_assets=assets,
        master_enrollment=[("A",)] * 2,
    )
    assert collect_multiset(
        unsupported_df.select("asset_id", "days_unsupported", "is_enrolled")
    ) == {("A", 1, True): 1}


def test_date_parsing_uses_first_matching_format(spark, run):
    expected_by_text = {
        "01/02/2024": ("MM/dd/yyyy", date(2024, 1, 2)),
        "31/12/2022": ("dd/MM/yyyy", date(2022, 12, 31)),
        " 29-fEB-2024 ": ("dd-MMM-yyyy", date(2024, 2, 29)),
        "2024-02-03 23:59:59": ("yyyy-MM-dd HH:mm:ss", date(2024, 2, 3)),
        "15821010": ("yyyyMMdd", date(1582, 10, 10)),
    }
    malformed_dates = [
        "2024",
        "2024-02-30",
        "2024-02-03 24:00:00",
        "01-Foo-2024",
        "00000101",
        "20240101\n",
    ]
    expected_by_text |= dict.fromkeys(malformed_dates, (None, None))
    assets = [{"eol_date": text} for text in [*expected_by_text, "", None]]
    parsed_df = run(validation.mixed_format_dates, master_assets=assets)
    assert collect_multiset(
        parsed_df.select("date_text", "matched_format", "parsed_date")
    ) == Counter((text, *expected) for text, expected in expected_by_text.items())
    strict_expr = date_sql("text", list(validation.DATE_FORMATS), strict=True)
    with pytest.raises(PySparkException, match="Malformed date"):
        table(spark, "text string", [("2024",)]).selectExpr(strict_expr).collect()


def test_sketches_preserve_scan_parallelism(spark):
    df = spark.range(0, 60_000, numPartitions=150).selectExpr(
        "double(id) AS v", "'all' AS kind"
    )
    quartiles_df = sketches.approx_quartiles(df, "v", "kind")
    cardinality_df = sketches.column_cardinality(df)
    assert "Coalesce " not in get_executed_plan(quartiles_df) + get_executed_plan(
        cardinality_df
    )
    for row in quartiles_df.collect():
        assert row[2:] == pytest.approx((60_000, 15_000, 30_000, 45_000), abs=60)
    assert cardinality_df.first()[1:] == pytest.approx((60_000, 60_000), rel=0.03)
