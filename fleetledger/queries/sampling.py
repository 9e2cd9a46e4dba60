"""Sampling, ordering and synthetic test data. All random operations use the default seed."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.domain import DEFAULT_SEED
from fleetledger.operators import ranking, sampling
from fleetledger.plans import faults, refresh
from fleetledger.plans.enrichment import build_employee_roster
from fleetledger.sources.scratch import new_scratch_path
from fleetledger.sources.tables import read_table, read_tables

STOCKTAKE_SHARE = 0.05
HEAD_SHARE = Fraction(10, 12)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 5% of the asset register for a stocktake."""
    assets = read_table(spark, data_dir, "master_assets")
    return sampling.sample_exact(assets, STOCKTAKE_SHARE, DEFAULT_SEED)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the enrollment rows in a reproducible random order."""
    enrollment = read_table(spark, data_dir, "master_enrollment")
    return sampling.shuffle_rows(enrollment, DEFAULT_SEED).rows


def slice_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by descending price and label the top five sixths as head, the rest as tail."""
    assets = read_table(spark, data_dir, "master_assets")
    order_by = [
        F.desc("purchase_price_usd"),
        *map(F.asc_nulls_last, ("asset_id", "serial_number")),
    ]
    asset_prices = assets.select("asset_id", "serial_number", "purchase_price_usd")
    return ranking.split_by_rank(asset_prices, order_by, HEAD_SHARE)


SLICE_BY_RANK_SQL = """
SELECT row_number() OVER (ORDER BY purchase_price_usd DESC, asset_id, serial_number) AS rank_no,
       asset_id, serial_number, purchase_price_usd,
       if(rank_no * 12 <= count(*) OVER () * 10, 'head', 'tail') AS slice_name
FROM master_assets
"""


def assign_profile_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign profile settings to enrolled devices so that each profile meets its quota."""
    enrollment, profiles = read_tables(
        spark, data_dir, "master_enrollment", "enrollment_profiles"
    )
    devices = enrollment.select("serial_number", "primary_user")
    return sampling.assign_quota(devices, profiles, DEFAULT_SEED)


def extract_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an employee file with the original IDs and synthetic details, and return its rows."""
    employees = read_table(spark, data_dir, "master_employees")
    return refresh.extract_employees(
        employees, new_scratch_path(spark, "masters"), DEFAULT_SEED
    )


def extract_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an enrollment file with exact counts of injected faults, and return its rows."""
    assets, employees, profiles = read_tables(
        spark, data_dir, "master_assets", "master_employees", "enrollment_profiles"
    )
    return refresh.extract_enrollment(
        assets,
        build_employee_roster(employees),
        profiles,
        new_scratch_path(spark, "masters"),
        DEFAULT_SEED,
    )


def planted_fault_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known faults into synthetic enrollment data and count how many the audit detects."""
    assets, employees = read_tables(
        spark, data_dir, "master_assets", "master_employees"
    )
    return faults.compute_fault_recall(
        assets, build_employee_roster(employees), DEFAULT_SEED
    )
