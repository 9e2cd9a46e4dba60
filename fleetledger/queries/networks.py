"""Graph queries over employees and asset tags linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans import networks
from fleetledger.sources.tables import read_tables


def swap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of employees linked by devices that one owns and another uses."""
    return networks.find_swap_groups(
        *read_tables(
            spark, data_dir, "master_assets", "master_enrollment", "master_employees"
        )
    )


def device_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster asset tags linked by shared serial numbers as a result of retagging or repairs."""
    return networks.cluster_device_identities(
        *read_tables(spark, data_dir, "master_assets", "asset_changes")
    )


def lost_device_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that a lost device could expose, directly or through shared devices."""
    return networks.compute_lost_device_exposure(
        *read_tables(
            spark, data_dir, "master_assets", "enrollment_feed", "master_employees"
        )
    )
