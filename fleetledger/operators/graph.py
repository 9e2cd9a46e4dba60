"""Connected components and hop distances over a bipartite membership graph.

The input is rows of ``(member, group)``, and two members are linked if they share a group.
Groups are never expanded into member pairs, so they can be of any size. Every step is written
to scratch storage, which truncates lineage and limits recomputation after an executor is lost.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup_join
from fleetledger.operators.skew import HeavyKeys, find_skewed_keys
from fleetledger.session import can_broadcast
from fleetledger.sources.files import escape_glob
from fleetledger.sources.scratch import new_scratch_path, materialize_as_parquet

JOINS_PER_PLAN = 8
# A node that many others were merged into ranks early in the random order. Reusing the order
# for a few steps merges its new neighbours into it too; a new order would merge only half.
STEPS_PER_ORDER = 3


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``member``, ``component`` and ``size`` for every member that is linked to another.

    A component's id is its smallest member. The graph is contracted until no edges remain,
    which takes a logarithmic number of steps even on one long chain (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    scratch_dir = new_scratch_path(memberships.sparkSession, "components")
    checkpoint_ids = count()

    def checkpoint(df: DataFrame) -> DataFrame:
        return materialize_as_parquet(df, f"{scratch_dir}/{next(checkpoint_ids)}")

    edges = checkpoint(
        _symmetrize_edges(
            _build_star_edges(
                checkpoint(memberships.toDF("member", "group").distinct())
            )
        )
    )
    steps = []
    while not steps or not edges.isEmpty():
        order = len(steps) // STEPS_PER_ORDER
        # Only a high-degree node can become the label of many nodes, and so a skewed key.
        steps.append((_pick_labels(edges, order), find_skewed_keys(edges, "node")))
        edges = checkpoint(_contract_edges(edges, *steps[-1]))

    # Compose the label mappings in reverse: the small, late ones first and the full one only once.
    labels, _ = steps.pop()
    while steps:
        step_labels, heavy = steps.pop()
        joined = lookup_join(
            step_labels, labels.toDF("label", "final"), "label", heavy=heavy
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
        if len(steps) % JOINS_PER_PLAN == 0:
            labels = checkpoint(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    node_components = lookup_join(labels, components, "label", "inner")
    return node_components.select(F.col("node").alias("member"), "component", "size")


def hop_distances(memberships: DataFrame, start_groups: DataFrame) -> DataFrame:
    """Return ``member`` and ``hops`` for every member reachable from the start groups.

    Members of a start group are 1 hop away. The search is breadth-first and writes only the
    frontier at each step. Whenever half of the remaining members have been visited, their links
    are pruned, so later steps scan less data and all the rewrites cost about one extra pass.
    """
    spark = memberships.sparkSession
    scratch_dir = new_scratch_path(spark, "hops")
    links = materialize_as_parquet(
        memberships.toDF("member", "group").distinct(), f"{scratch_dir}/links"
    )
    skewed_groups = find_skewed_keys(links, "group")

    def filter_by_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
        return lookup_join(
            df, groups.select("group").distinct(), "group", "semi", heavy=skewed_groups
        )

    # Drop single-member groups, which are the majority and cannot connect any members.
    shared_groups = links.groupBy("group").count().where(F.col("count") > 1)
    shared_links = materialize_as_parquet(
        filter_by_groups(links, shared_groups), f"{scratch_dir}/shared"
    )
    skewed_members = find_skewed_keys(shared_links, "member")

    next_frontier = (
        filter_by_groups(links, start_groups.toDF("group")).select("member").distinct()
    )
    schema = next_frontier.withColumn("hops", F.lit(1)).schema

    def read_levels() -> DataFrame:
        return spark.read.schema(schema).parquet(f"{escape_glob(scratch_dir)}/levels")

    prev_frontier = next_frontier.where(F.lit(False))
    members_until_prune = _members_before_pruning(shared_links)
    for hops in count(1):
        frontier = materialize_as_parquet(
            next_frontier, f"{scratch_dir}/levels/hops={hops}"
        )
        if not (frontier_size := frontier.count()):
            break
        if members_until_prune <= 0:
            visited = read_levels().where(F.col("hops") < hops).select("member")
            remaining_links = lookup_join(
                shared_links, visited, "member", "anti", heavy=skewed_members
            )
            shared_links = materialize_as_parquet(
                remaining_links, f"{scratch_dir}/shared-{hops}"
            )
            members_until_prune = _members_before_pruning(shared_links)
        members_until_prune -= frontier_size
        frontier_links = lookup_join(
            shared_links, frontier, "member", "semi", heavy=skewed_members
        )
        # Materialize for accurate size statistics, so a small frontier avoids shuffling the links.
        groups = materialize_as_parquet(
            frontier_links.select("group").distinct(), f"{scratch_dir}/groups-{hops}"
        )
        neighbours = filter_by_groups(shared_links, groups).select("member").distinct()
        # The graph is undirected, so a visited neighbour is in the current or previous frontier.
        next_frontier = neighbours.join(frontier.union(prev_frontier), "member", "anti")
        prev_frontier = frontier
    return read_levels()


def _members_before_pruning(links: DataFrame) -> float:
    """Return about half the member count, or infinity if ``links`` can be broadcast.

    Links that are small enough to broadcast are not worth pruning.
    """
    if can_broadcast(links):
        return math.inf
    return links.agg(F.approx_count_distinct("member")).first()[0] / 2


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Build an edge from each member to its group's smallest member."""
    hubs = (
        links.groupBy("group")
        .agg(F.min("member").alias("hub"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    joined = lookup_join(links, hubs, "group", "inner")
    return joined.where(F.col("member") != F.col("hub")).select("member", "hub")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(F.col, edges.columns)
    directions = F.array(
        F.struct(src.alias("node"), dst.alias("neighbour")),
        F.struct(dst.alias("node"), src.alias("neighbour")),
    )
    return edges.select(F.inline(directions)).distinct()


def _pick_labels(edges: DataFrame, order: int) -> DataFrame:
    """Label each node with whichever of itself and its neighbours hashes lowest under ``order``."""

    def sort_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(order), col_name).alias("draw"),
            F.col(col_name).alias("label"),
        )

    min_key = F.least(sort_key("node"), sort_key("neighbour"))
    return edges.groupBy("node").agg(F.min(min_key)["label"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Relabel both endpoints of every edge, then drop self-loops and duplicate edges."""
    for endpoint in ("node", "neighbour"):
        labelled = lookup_join(
            edges, labels.toDF(endpoint, "label"), endpoint, "inner", heavy=heavy
        )
        edges = labelled.withColumn(endpoint, F.col("label")).drop("label")
    return edges.where(F.col("node") != F.col("neighbour")).distinct()
