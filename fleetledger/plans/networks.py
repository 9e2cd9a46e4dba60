"""Graph analysis of employees and asset IDs linked by shared devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.domain import PLACEHOLDER_SERIAL
from fleetledger.operators.graph import connected_components, hop_distances
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.skew import find_skewed_keys_per_table, find_skewed_keys
from fleetledger.sources.scratch import materialize

# Placeholder values entered in the register when an asset has no serial.
PLACEHOLDER_SERIALS = ("", "N/A", PLACEHOLDER_SERIAL)


def find_swap_groups(
    assets: DataFrame, enrollment: DataFrame, employees: DataFrame
) -> DataFrame:
    """Find groups of employees connected by devices that one owns and another uses.

    Once a serial has an owner and a user, all its owners and users are connected, so a single
    serial vertex can replace the pairwise edges between them.
    """
    edges = (
        assets.select("assigned_to_id", "serial_number", F.lit(True))
        .union(enrollment.select("primary_user", "serial_number", F.lit(False)))
        .toDF("employee_id", "serial_number", "owns")
        .where(_is_not_placeholder_serial() & F.col("employee_id").isNotNull())
    )
    skewed_employees, skewed_serials = find_skewed_keys_per_table(
        edges.select("employee_id"), edges.select("serial_number")
    )
    employee_ids = employees.select("employee_id").distinct()
    valid_edges = materialize(
        lookup_join(edges, employee_ids, "employee_id", "semi", heavy=skewed_employees)
    )
    is_swapped = (F.min("owns") != F.max("owns")) & (
        F.min("employee_id") != F.max("employee_id")
    )
    swapped_serials = (
        valid_edges.groupBy("serial_number")
        .agg(is_swapped.alias("links"))
        .where("links")
    )
    swap_edges = lookup_join(
        valid_edges, swapped_serials, "serial_number", "semi", heavy=skewed_serials
    )
    components = connected_components(swap_edges.select("employee_id", "serial_number"))
    return components.toDF("employee_id", "group_id", "group_size")


def cluster_device_identities(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Assign each asset ID to a cluster of asset IDs connected by shared serials."""
    columns = ("asset_id", "serial_number")
    edges = (
        assets.select(*columns)
        .union(changes.select(*columns))
        .dropna(subset="asset_id")
    )
    components = connected_components(
        edges.where(~F.col("serial_number").isin(*PLACEHOLDER_SERIALS))
    )
    asset_ids = edges.select("asset_id").distinct()
    return asset_ids.join(
        components.withColumnRenamed("member", "asset_id"), "asset_id", "left"
    ).select(
        "asset_id",
        F.coalesce("component", "asset_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def compute_lost_device_exposure(
    assets: DataFrame, feed: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return employees reachable from a lost device via shared devices, with their hop counts."""
    usage_edges = feed.where(_is_not_placeholder_serial()).select(
        F.col("primary_user").alias("employee_id"), "serial_number"
    )
    valid_edges = lookup_join(
        usage_edges.distinct(),
        employees.select("employee_id").distinct(),
        "employee_id",
        "semi",
        heavy=find_skewed_keys(usage_edges, "employee_id"),
    )
    lost_serials = assets.where(F.col("asset_status") == "Lost").select("serial_number")
    return hop_distances(valid_edges, lost_serials).toDF("employee_id", "hops")


def _is_not_placeholder_serial() -> Column:
    return F.col("serial_number") != PLACEHOLDER_SERIAL
