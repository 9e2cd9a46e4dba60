import math
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetledger import domain, schemas
from fleetledger.functions.text import sql_in_list
from fleetledger.plans import audit, enrichment, faults
from fleetledger.plans.profiles import build_default_profiles
from fleetledger.queries import sampling
from fleetledger.sources.tables import read_table
from tests.support import collect_multiset, collect_dicts, table


def assert_distribution(values, probabilities):
    """Assert that each value's count is within five standard deviations of its expected count."""
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        stddev = math.sqrt(counts.total() * probability * (1 - probability))
        assert abs(counts[value] - counts.total() * probability) <= 5 * stddev + 2


def uniform_weights(values):
    return dict.fromkeys(values, 1 / len(values))


def make_roster(spark, *ids):
    return enrichment.build_employee_roster(
        table(spark, "employee_id string", zip(ids))
    )


def make_laptops(spark, count, status="In_Use", owner="NV-1"):
    constants = {
        "device_category": "Laptop",
        "asset_status": status,
        "assigned_to_id": owner,
    }
    serials_df = spark.range(count).select(
        F.col("id").cast("string").alias("serial_number")
    )
    laptops_df = serials_df.withColumns(
        {name: F.lit(value).cast("string") for name, value in constants.items()}
    )
    return laptops_df.to(schemas.ASSETS)


def test_enrichment_assigns_owner_and_campus_uniformly_to_active_assets(spark):
    download_df = (
        make_laptops(spark, 3_000)
        .union(make_laptops(spark, 50, None))
        .to(schemas.DOWNLOAD)
    )
    enriched_df = enrichment.enrich_assets(
        download_df, make_roster(spark, *"aaaaabcd"), seed=1
    )
    rows = collect_dicts(enriched_df)
    assert collect_multiset(
        enriched_df.select(download_df.columns)
    ) == collect_multiset(download_df)
    assert {row["assigned_to_id"] for row in rows if not row["asset_status"]} == {None}
    combinations = [
        (owner, campus) for owner in "abcd" for campus in enrichment.CAMPUSES
    ]
    assignments = [
        (row["assigned_to_id"], row["campus"]) for row in rows if row["asset_status"]
    ]
    assert_distribution(assignments, uniform_weights(combinations))


def test_synthetic_employees_preserve_ids_and_randomize_attributes(spark, folder):
    rows = collect_dicts(sampling.extract_employees(spark, folder))
    ids = {
        row["employee_id"]
        for row in collect_dicts(read_table(spark, folder, "master_employees"))
    }
    assert sorted(row["employee_id"] for row in rows) == sorted(ids)
    for row in rows:
        assert row["full_name"] == "Employee Name " + row["employee_id"].removeprefix(
            "NV-"
        )
        assert date(2020, 1, 1) <= row["join_date"] <= date(2025, 1, 1)
    assert_distribution(
        (row["department"] for row in rows), uniform_weights(enrichment.DEPARTMENTS)
    )
    assert_distribution(
        (row["position"] for row in rows), uniform_weights(enrichment.POSITIONS)
    )
    assert_distribution(
        (row["status"] for row in rows), {"Working": 0.9, "Disabled": 0.1}
    )


def test_generated_enrollment_has_exact_fault_counts(spark, folder):
    enrollment_df = sampling.extract_enrollment(spark, folder)
    rows = collect_dicts(enrollment_df)
    managed_df = read_table(spark, folder, "master_assets").where(domain.is_managed())
    employee_ids = {
        row["employee_id"]
        for row in collect_dicts(read_table(spark, folder, "master_employees"))
    }
    eligible_counts = Counter(
        row["asset_status"] in domain.ACTIVE_STATUSES
        for row in collect_dicts(managed_df)
    )
    enrolled_counts = Counter(
        row["asset_status"] in domain.ACTIVE_STATUSES for row in rows
    )
    assert enrolled_counts[True] == round(Fraction(97, 100) * eligible_counts[True])
    assert enrolled_counts[False] == round(Fraction(5, 100) * eligible_counts[False])
    common_columns = ["serial_number", "asset_status", "assigned_to_id"]
    assert collect_multiset(enrollment_df.select(common_columns)) <= collect_multiset(
        managed_df.select(common_columns)
    )

    n_user_faults = round(Fraction(12, 100) * len(rows))
    fault_counts = Counter(row["fault"] for row in rows)
    assert (fault_counts["swapped"], fault_counts["orphan"]) == (
        n_user_faults * 10 // 12,
        n_user_faults - n_user_faults * 10 // 12,
    )
    for row in rows:
        user = row["primary_user"]
        owner = row["assigned_to_id"]
        checks_by_fault = {"none": user == owner, "orphan": user == "NV-999"}
        assert checks_by_fault.get(row["fault"], user in employee_ids and user != owner)
        assert row["os"] is not None


def test_generated_enrollment_is_independent_of_partitioning(spark):
    assets_df = make_laptops(spark, 150).union(make_laptops(spark, 150))
    args = (
        make_roster(spark, "NV-1", "NV-2", "NV-3"),
        build_default_profiles(spark),
        5,
    )
    baseline = collect_multiset(faults.generate_enrollment(assets_df, *args))
    assert baseline == collect_multiset(
        faults.generate_enrollment(assets_df.repartition(3), *args)
    )


@pytest.mark.parametrize(("owner", "others"), [("b", "ac"), ("c", "ab"), (None, "abc")])
def test_swapped_user_is_sampled_uniformly_excluding_owner(spark, owner, others):
    all_swapped_rates = faults.FaultRates(1, 0, 1, Fraction(1))
    assets_df = make_laptops(spark, 900, owner=owner)
    injected_df = faults.inject_faults(
        assets_df, make_roster(spark, *"abc"), 1, all_swapped_rates
    )
    assert_distribution(
        (row["primary_user"] for row in collect_dicts(injected_df)),
        uniform_weights(others),
    )


def test_orphan_user_id_does_not_collide_with_employee_ids(spark):
    ids = ("NV-999", "NV-9999")
    injected_df = faults.inject_faults(
        make_laptops(spark, 200), make_roster(spark, *ids), seed=1
    )
    (orphan_id,) = {
        row["primary_user"]
        for row in collect_dicts(injected_df)
        if row["fault"] == "orphan"
    }
    assert orphan_id not in ids


def test_audit_detects_injected_faults_without_unexpected_false_positives(
    spark, folder
):
    assets = collect_dicts(read_table(spark, folder, "master_assets"))
    serial_counts = Counter(
        row["serial_number"] for row in assets if row["serial_number"] is not None
    )
    eligible_counts = Counter(
        row["asset_status"] in domain.ACTIVE_STATUSES
        for row in assets
        if serial_counts[row["serial_number"]] == 1
        and row["device_category"] in domain.MANAGED_CATEGORIES
    )
    n_active_enrolled = round(Fraction(97, 100) * eligible_counts[True])
    n_ghosts = round(Fraction(5, 100) * eligible_counts[False])
    metrics = {
        row.fault: row for row in sampling.planted_fault_recall(spark, folder).collect()
    }
    assert (
        metrics["missing"].planted
        == metrics["missing"].found
        == eligible_counts[True] - n_active_enrolled
    )
    assert metrics["ghost"].found <= metrics["ghost"].planted == n_ghosts
    assert metrics["user"].planted == round(
        Fraction(12, 100) * (n_active_enrolled + n_ghosts)
    )
    assert 0 <= metrics["user"].planted - metrics["user"].found <= n_ghosts
    n_uncategorized = sum(
        row["asset_status"] in domain.ACTIVE_STATUSES
        for row in assets
        if serial_counts[row["serial_number"]] == 1 and row["device_category"] is None
    )
    assert [row.false_alarms for row in metrics.values()] == [n_uncategorized, 0, 0]


def test_broken_scope_rule_produces_false_positives(spark, monkeypatch):
    servers_df = make_laptops(spark, 10, "In_Use").withColumn(
        "device_category", F.lit("Server")
    )
    roster = make_roster(spark, "NV-1", "NV-2")
    assert ("missing", 0, 0, 0) in collect_multiset(
        faults.compute_fault_recall(servers_df, roster, 1)
    )
    unmanaged_predicate = (
        f"device_category NOT IN {sql_in_list(domain.MANAGED_CATEGORIES)}"
    )
    broken_sql = audit._label_sql(domain.DEFAULT_POLICY).replace(
        unmanaged_predicate, "FALSE"
    )
    monkeypatch.setattr(audit, "_label_sql", lambda policy: broken_sql)
    assert ("missing", 0, 0, 10) in collect_multiset(
        faults.compute_fault_recall(servers_df, roster, 1)
    )


def test_audit_detects_all_inactive_ghost_devices(spark):
    metrics_df = faults.compute_fault_recall(
        make_laptops(spark, 400, "Lost"), make_roster(spark, "NV-1", "NV-2"), 1
    )
    assert collect_multiset(metrics_df) == Counter(
        [("missing", 0, 0, 0), ("ghost", 20, 20, 0), ("user", 2, 0, 0)]
    )
