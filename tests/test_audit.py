from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetledger import domain, schemas
from fleetledger.plans import audit, refresh, star_schema
from fleetledger.sources.tables import read_tables
from fleetledger.sources.warehouse import Warehouse
from tests.support import (
    collect_multiset,
    data_dir,
    get_executed_plan,
    measure_largest_task_share,
    collect_dicts,
    table,
)

ABSENT = "absent"

# Fields: serial number, category, status, owner, enrolled user, expected label, expected findings.
CASES = [
    ("S01", "Laptop", "In_Use", "NV-1", "NV-1", audit.HEALTHY, ""),
    ("S02", "Desktop", "Under_Maintenance", "NV-1", "NV-2", audit.MISMATCH, "mismatch"),
    ("S03", "Laptop", "In_Use", "NV-2", "NV-999", audit.MISMATCH, "mismatch virtual"),
    ("S04", "Laptop", "In_Use", "NV-2", None, audit.MISMATCH, "mismatch virtual"),
    ("S05", "Laptop", "In_Use", None, "NV-1", audit.MISMATCH, "mismatch"),
    ("S06", "Laptop", "In_Use", None, None, audit.HEALTHY, "mismatch virtual"),
    ("S07", "Laptop", None, None, None, audit.IN_STORAGE, "mismatch virtual"),
    ("S08", "Desktop", "In_Use", "NV-3", ABSENT, audit.MISSING, "missing"),
    ("S09", "Laptop", "In_Storage", None, ABSENT, audit.IN_STORAGE, ""),
    ("S10", "Laptop", "Lost", None, ABSENT, audit.IN_STORAGE, ""),
    ("S11", "Laptop", "Retired", None, ABSENT, audit.OUT_OF_SCOPE, ""),
    ("S12", "Laptop", "Retired", None, None, audit.GHOST, "ghost mismatch virtual"),
    ("S13", "Server", "Lost", None, "NV-1", audit.GHOST, "ghost mismatch"),
    ("S14", "Server", "In_Use", "NV-3", ABSENT, audit.OUT_OF_SCOPE, "missing"),
    ("S15", "IoT", "In_Use", "NV-1", "NV-2", audit.OUT_OF_SCOPE, "mismatch"),
    ("S16", None, "In_Use", "NV-1", ABSENT, audit.MISSING, "missing"),
    ("S17", ABSENT, None, None, "NV-999", audit.UNKNOWN, ""),
    (None, "Laptop", "In_Use", "NV-1", ABSENT, audit.UNKNOWN, "missing"),
]
EXPECTED_LABEL_COUNTS = Counter((case[0], case[5]) for case in CASES)


@pytest.fixture
def fleet(spark):
    asset_columns = (
        "serial_number",
        "device_category",
        "asset_status",
        "assigned_to_id",
    )
    registered_cases = [case for case in CASES if case[1] != ABSENT]
    assets = [
        dict(zip(asset_columns, case), purchase_price_usd=10.0)
        for case in registered_cases
    ]
    enrollment = [(case[0], case[4]) for case in CASES if case[4] != ABSENT]
    employees = [("NV-1", None, "IT"), ("NV-2", None, "HR"), ("NV-3", None, "IT")]
    return (
        table(spark, schemas.ASSETS, assets),
        table(spark, schemas.ENROLLMENT, enrollment),
        table(spark, schemas.EMPLOYEES, employees),
    )


def publish(
    spark, warehouse_dir, assets_df, enrollment_df, policy=domain.DEFAULT_POLICY
):
    warehouse = Warehouse(spark, str(warehouse_dir))
    warehouse.replace(domain.STAGED_ASSETS, assets_df)
    warehouse.replace(domain.STAGED_ENROLLMENT, enrollment_df)
    refresh.publish_views(warehouse, policy=policy)
    return warehouse.read(domain.AUDIT_VIEW)


def test_audit_rules_assign_expected_labels(spark, tmp_path, fleet):
    audit_df = audit.asset_audit(*fleet[:2])
    assert (
        collect_multiset(audit_df.select("serial_number", "audit_status"))
        == EXPECTED_LABEL_COUNTS
    )
    assert collect_multiset(publish(spark, tmp_path, *fleet[:2])) == collect_multiset(
        audit_df
    )
    assert dict(audit.audit_summary(*fleet[:2]).collect()) == Counter(
        case[5] for case in CASES
    )


def test_write_star_schema_is_idempotent_with_unique_dimension_keys(
    spark, tmp_path, fleet
):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        star_schema.write_star_schema(warehouse, *fleet[:2])
    facts = collect_dicts(warehouse.read(star_schema.FACT_TABLE))
    assert len(facts) == len(CASES)
    for dimension, (key, _) in star_schema.DIMENSIONS.items():
        keys = [row[key] for row in collect_dicts(warehouse.read(dimension))]
        assert sorted(keys) == sorted({fact[key] for fact in facts})


def test_audit_summary_prunes_unused_columns(spark):
    input_dfs = read_tables(
        spark, data_dir("sf0.001"), "master_assets", "master_enrollment"
    )
    plan = get_executed_plan(audit.audit_summary(*input_dfs))
    assert "physical_location" not in plan
    assert "entra_join_type" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("hot", ["7", "unpaired", None])
@pytest.mark.parametrize("crowded_side", [0, 1])
def test_hot_join_key_does_not_skew_audit_view(spark, tmp_path, hot, crowded_side):
    id_string = F.col("id").cast("string")
    base_df = spark.range(30_000).withColumns(
        {
            "serial_number": id_string,
            "assigned_to_id": id_string,
            "primary_user": id_string,
        }
    )
    input_dfs = [base_df, base_df]
    skewed_key = F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(id_string)
    input_dfs[crowded_side] = base_df.withColumn("serial_number", skewed_key)
    view_df = publish(
        spark,
        tmp_path,
        input_dfs[0].to(schemas.ASSETS),
        input_dfs[1].to(schemas.ENROLLMENT),
    )
    assert measure_largest_task_share(spark, lambda: view_df) < 0.15


def test_audit_view_shuffles_each_join_side_once(spark, tmp_path):
    input_dfs = read_tables(
        spark, data_dir("sf0.001"), "master_assets", "master_enrollment"
    )
    plan = get_executed_plan(publish(spark, tmp_path, *input_dfs))
    assert plan.count("Exchange") == 2
    assert "Aggregate" not in plan


@pytest.mark.parametrize(
    "lists",
    [
        {"active": ()},
        {"active": "In_Use"},
        {"active": ("Lost",)},
        {"retired": ("Sold",)},
    ],
)
def test_audit_policy_rejects_invalid_status_lists(lists):
    with pytest.raises(ValueError):
        domain.AuditPolicy(**lists)
