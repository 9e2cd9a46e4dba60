from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetledger import domain, schemas
from fleetledger.cli import main
from fleetledger.plans import audit, refresh, validation
from fleetledger.plans.quality_report import build_quality_report
from fleetledger.sources.jdbc import SETTINGS_PREFIX, SqlDatabase
from fleetledger.sources.tables import read_table
from fleetledger.sources.warehouse import Warehouse
from tests.awkward import csv_record
from tests.support import collect_multiset, data_dir, settings


def write_csv_file(path, schema, rows):
    lines = [schema.names, *([row.get(name) for name in schema.names] for row in rows)]
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(csv_record(line) + "\n" for line in lines))


def laptop(serial, bought="2024-05-06"):
    return {
        "serial_number": serial,
        "device_category": "Laptop",
        "asset_status": "In_Use",
        "purchase_date": bought,
        "assigned_to_id": "NV-1",
    }


def make_enrollment_rows(*serials):
    return [{"serial_number": serial, "primary_user": "NV-1"} for serial in serials]


@pytest.fixture
def masters(tmp_path):
    folder = tmp_path / "masters"
    write_csv_file(
        folder / "master_assets.csv", schemas.ASSETS, [laptop("A"), laptop("B", "soon")]
    )
    write_csv_file(
        folder / "master_employees.csv", schemas.EMPLOYEES, [{"employee_id": "NV-1"}]
    )
    write_csv_file(
        folder / "master_enrollment.csv",
        schemas.PRIOR_ENROLLMENT,
        make_enrollment_rows("A", "N/A"),
    )
    return folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_full_refresh_stages_seeds_publishes_and_reports(masters, warehouse):
    report = refresh.run_full_refresh(str(masters), warehouse)
    expected = Counter([(audit.HEALTHY, 1), (audit.MISSING, 1), (audit.UNKNOWN, 1)])
    assert collect_multiset(report.audit_summary) == expected
    assert (
        collect_multiset(
            warehouse.read(domain.AUDIT_VIEW).groupBy("audit_status").count()
        )
        == expected
    )
    assert ("trf_assets", 6, "purchase_date", "date", True, 2, 1) in collect_multiset(
        report.inventory
    )
    rates = warehouse.read(domain.STAGED_ASSETS).select("depreciation_rate").collect()
    assert all(0.25 <= rate < 0.33 for (rate,) in rates)


def test_failed_refresh_leaves_later_tables_unchanged_and_can_be_rerun(
    masters, warehouse
):
    refresh.run_full_refresh(str(masters), warehouse)
    write_csv_file(
        masters / "master_enrollment.csv",
        schemas.ENROLLMENT,
        make_enrollment_rows("A", "B", "B"),
    )
    (masters / "master_employees.csv").write_text("wrong,header\n")
    with pytest.raises(refresh.StageFailedError, match="load dim_employees"):
        refresh.run_full_refresh(str(masters), warehouse)
    assert warehouse.read(domain.STAGED_EMPLOYEES).count() == 1
    assert warehouse.read(domain.STAGED_ENROLLMENT).count() == 2

    write_csv_file(masters / "master_employees.csv", schemas.EMPLOYEES, [])
    summary = refresh.run_full_refresh(str(masters), warehouse).audit_summary
    assert collect_multiset(summary) == {(audit.HEALTHY, 3): 1}


def test_load_staging_is_idempotent(masters, warehouse):
    expected = Counter(
        [("stg_assets", 2, 26), ("dim_employees", 1, 5), ("stg_enrollment", 2, 11)]
    )
    for _ in range(2):
        assert (
            collect_multiset(refresh.load_staging(str(masters), warehouse)) == expected
        )


def test_strict_refresh_fails_on_malformed_date(masters, warehouse):
    with pytest.raises(refresh.StageFailedError) as exc_info:
        refresh.run_full_refresh(str(masters), warehouse, strict=True)
    assert "purchase_date: soon" in str(exc_info.value.__cause__)


def test_quality_report_reads_all_inputs_from_single_source(masters, warehouse):
    def get_enrollment_count(report):
        return (
            report.summary.where(F.col("metric").contains("Records")).first().row_count
        )

    refresh.load_files(
        str(masters), warehouse, [refresh.ASSET_FILE, refresh.ENROLLMENT_FILE]
    )
    refresh.publish_views(warehouse)
    write_csv_file(
        masters / "extract_enrollment.csv",
        schemas.ENROLLMENT,
        make_enrollment_rows(*"ABCDE"),
    )
    fallback = build_quality_report(warehouse, str(masters))
    assert (fallback.source, get_enrollment_count(fallback)) == ("csv", 5)
    with pytest.raises(FileNotFoundError):
        build_quality_report(warehouse, str(masters / "nowhere"))

    refresh.load_files(str(masters), warehouse, [refresh.EMPLOYEE_FILE])
    refresh.publish_views(warehouse)
    published = build_quality_report(warehouse, str(masters))
    assert (published.source, get_enrollment_count(published)) == ("tables", 2)


def test_every_row_is_valid_or_quarantined_with_failed_rules(
    spark, warehouse, awkward_dir
):
    assets = read_table(spark, awkward_dir, "master_assets")
    validation.validate_assets(assets, warehouse)
    valid, quarantined = map(
        warehouse.read,
        (validation.VALID_ASSETS_TABLE, validation.ASSET_QUARANTINE_TABLE),
    )
    assert collect_multiset(valid) + collect_multiset(
        quarantined.drop("broken_rules")
    ) == collect_multiset(assets)
    assert quarantined.where(F.size("broken_rules") == 0).isEmpty()


def test_cli_refreshes_from_download_and_exports_to_database(spark, tmp_path, capsys):
    devices = [laptop(f"S{i}") for i in range(200)]
    write_csv_file(tmp_path / "download" / "devices.csv", schemas.DOWNLOAD, devices)
    (tmp_path / "ids.csv").write_text("employee_id\nNV-1\nNV-2\nNV-3\n")
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    source_args = [
        f"--download={tmp_path}/download",
        f"--employee-ids={tmp_path}/ids.csv",
    ]
    main(["refresh", warehouse_arg, f"--masters={tmp_path}/masters", *source_args])
    main(["quality", warehouse_arg])
    assert "(3.0% of assets)" in capsys.readouterr().out

    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    with settings(spark, {f"{SETTINGS_PREFIX}url": url}):
        main(["export", warehouse_arg, domain.AUDIT_VIEW])
        exported = SqlDatabase.from_settings(spark).read(domain.AUDIT_VIEW)
    counts = dict(exported.groupBy("audit_status").count().collect())
    assert counts == {audit.MISSING: 6, audit.MISMATCH: 23, audit.HEALTHY: 171}


def test_cli_prints_quality_details_and_writes_dashboards(masters, warehouse, capsys):
    refresh.load_files(str(masters), warehouse)
    main(["quality", f"--warehouse={warehouse.root}", "--details"])
    assert "findings_preview" in capsys.readouterr().out
    main(["dashboards", f"--warehouse={warehouse.root}", "--as-of=2026-05-06"])
    lifecycle = warehouse.read("rpt_inventory_lifecycle")
    assert collect_multiset(lifecycle) == Counter(
        [("Laptop", None, 2, 1), ("Laptop", None, None, 1)]
    )
    assert warehouse.read("fact_audit").count() == 3


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    main(["list"])
    assert "How many devices are in each audit state." in capsys.readouterr().out
    path_args = [f"--data={data_dir('sf0.001')}", f"--output={tmp_path}/top"]
    main(["query", "top_priced_assets", *path_args])
    assert pq.read_table(tmp_path / "top").num_rows == 5


def test_staging_preserves_undeclared_columns_across_reloads(masters, warehouse):
    def refresh_with_columns(*extra_cols):
        schema = StructType(
            [*(StructField(name, StringType()) for name in extra_cols), *schemas.ASSETS]
        )
        write_csv_file(
            masters / "master_assets.csv",
            schema,
            [laptop("A") | dict.fromkeys(extra_cols, "7")],
        )
        refresh.run_full_refresh(str(masters), warehouse)

    refresh_with_columns("floor", "rack")
    refresh_with_columns("rack")
    with pytest.raises(refresh.StageFailedError):
        refresh_with_columns("floor", "shelf")
    staged = warehouse.read(domain.STAGED_ASSETS)
    assert staged.columns == ["floor", "rack", *schemas.ASSETS.names]
    assert collect_multiset(staged.select("floor", "rack")) == {(None, 7): 1}
    assert warehouse.read(domain.CLEAN_ASSETS).columns == schemas.ASSETS.names


def test_refresh_accepts_custom_date_formats_and_rate_bands(masters, warehouse):
    write_csv_file(
        masters / "master_assets.csv", schemas.ASSETS, [laptop("A", "06.05.2024")]
    )
    options = {"date_formats": ["dd.MM.yyyy"], "bands": {"Laptop": (0.5, 0.6)}}
    refresh.run_full_refresh(str(masters), warehouse, **options)
    (asset,) = warehouse.read(domain.CLEAN_ASSETS).collect()
    assert asset.purchase_date == date(2024, 5, 6)
    assert 0.5 <= asset.depreciation_rate < 0.6


def test_refresh_applies_audit_policy_to_view_and_report(masters, warehouse):
    policy = domain.AuditPolicy(managed_categories=("Server",))
    report = refresh.run_full_refresh(str(masters), warehouse, policy=policy)
    published = warehouse.read(domain.AUDIT_VIEW).groupBy("audit_status").count()
    for counts in (report.audit_summary, published):
        assert dict(counts.collect()) == {audit.OUT_OF_SCOPE: 2, audit.UNKNOWN: 1}


def test_cli_refreshes_sql_database_and_reports_quality(spark, masters, capsys):
    url = "jdbc:derby:memory:refreshed;create=true"
    with settings(spark, {f"{SETTINGS_PREFIX}url": url}):
        main(["refresh-database", f"--masters={masters}"])
        main(["quality"])
        rerun_report = refresh.run_database_refresh(
            str(masters), SqlDatabase.from_settings(spark)
        )
    assert "Read from: tables" in capsys.readouterr().out
    assert collect_multiset(
        rerun_report.where("section <> 'quality'").drop("section")
    ) == Counter(
        [("stg_assets", 2), ("dim_employees", 1), ("stg_enrollment", 2)]
        + [(audit.HEALTHY, 1), (audit.MISSING, 1), (audit.UNKNOWN, 1)]
    )
    assert ("quality", "Missing Enrollment", 1) in collect_multiset(rerun_report)


def test_refresh_from_download_accepts_profile_table(
    spark, tmp_path, masters, warehouse
):
    write_csv_file(
        tmp_path / "download" / "a.csv", schemas.DOWNLOAD, map(laptop, "ABCDE")
    )
    profile = {"profile_id": "1", "weight": "1", "os": "Linux"}
    write_csv_file(
        tmp_path / "profiles.csv", schemas.TABLES["enrollment_profiles"], [profile]
    )
    source_args = [
        f"--download={tmp_path}/download",
        f"--profiles={tmp_path}/profiles.csv",
    ]
    main(
        [
            "refresh",
            f"--masters={masters}",
            f"--warehouse={warehouse.root}",
            *source_args,
        ]
    )
    assert collect_multiset(warehouse.read(domain.STAGED_ENROLLMENT).select("os")) == {
        ("Linux",): 5
    }
