"""Group near-duplicate documents using banded min-max signatures (LSH) and exact verification.

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH bucket
are candidates, and the resulting groups are the same as if every candidate pair were verified on
its full shingle sets. The pairs are never materialized, because a single bucket may contain a
third of the corpus:

1. Each candidate is assigned to the cluster (``home``) of the most central node in any of its
   buckets. A cluster is split into cells of bounded size, each with a copy of that center node,
   and one task compares the sets in each cell. This resolves any number of near duplicates of one
   text in linear time. If the unmatched nodes contain a second large group of near duplicates,
   they are reassigned to a new cluster.
2. This leaves buckets that span several clusters, and nodes in multi-cell clusters that were not
   connected to their center. These are compared cell by cell, with no limit on comparisons. When
   both sides of a comparison are large, :mod:`~fleetledger.llm.overlap_bounds` first prunes nodes
   that provably have no match, such as texts that only share a template.
3. The resulting edges, at most one per node and cell, are merged into connected components.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.batches import add_computed_columns, pack_segments, unpack_segments
from fleetledger.llm.documents import (
    join_document_results,
    document_key,
    join_document_results_deduplicated,
    sanitize_text,
)
from fleetledger.llm.minmax_hashing import ShingleSets, SimilarityConfig
from fleetledger.llm.overlap_bounds import prune_comparison_groups
from fleetledger.llm.workspace import Store, store_result, workspace
from fleetledger.operators.graph import connected_components

_CHUNK_BYTES = 1 << 20
# With more slices than this on both sides, pruning a group is cheaper than comparing it in full.
_CROWDED_SLICES = 4
# Unmatched nodes move to a new cluster if a connected group of them fills this fraction of a cell.
# After the last reassignment they are compared like any other unmatched nodes.
_FAMILY_WEIGHT = 1 / 8
_MOVES = 8


class SliceSize(NamedTuple):
    """Approximate capacity of one side of a cell, in sets or shingles, whichever is reached first."""

    sets: int = 128
    shingles: int = 1 << 19


DEFAULT_SIMILARITY = SimilarityConfig()
DEFAULT_SLICE = SliceSize()


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    slice_size: SliceSize = DEFAULT_SLICE,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    ``component_id`` is the smallest id in the document's connected component, or null if no
    document in it has an id. ``kept`` is true for rows whose id equals ``component_id``. A text
    that is null or has no words has no shingles and matches nothing. Rows with the same id but
    different text are treated as separate documents.
    """
    groups = _find_duplicate_groups(docs, similarity, slice_size)
    component_id = F.col("keeper.doc_id")
    is_kept = F.col("key.doc_id").eqNullSafe(component_id).alias("kept")
    return join_document_results(
        docs,
        groups.select("key", "n_shingles", component_id.alias("component_id"), is_kept),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    slice_size: SliceSize = DEFAULT_SLICE,
) -> DataFrame:
    """Keep exactly one row per group of near duplicates, the one with the smallest id."""
    groups = _find_duplicate_groups(docs, similarity, slice_size)
    return join_document_results_deduplicated(
        docs, groups.where(F.col("key") == F.col("keeper")).select("key")
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, slice_size: SliceSize
) -> DataFrame:
    """Return ``n_shingles`` and the canonical document (``keeper``) for each document ``key``."""
    texts = docs.select("doc_id", "text")
    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(texts, similarity))
        nodes = store(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "buckets")
            .agg(_min_document_key("key").alias("key"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        bucket_members = _find_shared_buckets(nodes, store)
        clusters = _assign_home_clusters(bucket_members, store).join(
            nodes.select("node", "key"), "node"
        )
        sets = store(
            _with_shingles(
                join_document_results_deduplicated(texts, clusters),
                similarity,
                slice_size,
            )
        )

        subclusters, cluster_edges = _compare_within_clusters(sets, similarity, store)
        comparison_groups = store(
            _build_comparison_groups(subclusters, bucket_members, store)
        )
        remaining_cells = _build_remaining_cells(
            comparison_groups, sets, similarity, store
        )
        remaining_edges = store(_link(remaining_cells, sets, similarity))

        canonical_docs = store(
            _select_canonical_documents(
                nodes, cluster_edges.union(remaining_edges), store
            )
        )
        documents = sketches.select("key", "digest", "n_shingles").distinct()
        joined = documents.join(canonical_docs, "digest", "left")
        grouped = joined.select(
            "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
        )
        return store_result(grouped, "near-duplicate-groups")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> tuple:
        sets = ShingleSets.of(chunk, similarity.shingle_words)
        return sets.sizes(), sets.digests(), list(sets.buckets(similarity))

    schema = "n_shingles long, digest binary, buckets array<long>"
    sketched = add_computed_columns(
        texts, sanitize_text(), schema, sketch_chunk, _CHUNK_BYTES
    )
    return sketched.select(
        document_key().alias("key"), "n_shingles", "digest", "buckets"
    )


def _find_shared_buckets(nodes: DataFrame, store: Store) -> DataFrame:
    """Return ``node``, ``bucket`` and ``centrality``, the total size of the node's shared buckets."""
    bucket_members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(bucket_members.groupBy("bucket").count().where("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return store(
        bucket_members.join(shared_buckets, "bucket").select(
            "node", "bucket", centrality
        )
    )


def _assign_home_clusters(bucket_members: DataFrame, store: Store) -> DataFrame:
    centers = bucket_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    candidate_centers = bucket_members.join(store(centers), "bucket")
    return candidate_centers.groupBy("node").agg(F.max("centre")["node"].alias("home"))


def _with_shingles(
    candidates: DataFrame, similarity: SimilarityConfig, size: SliceSize
) -> DataFrame:
    """Add each candidate's full shingle set and ``weight``, the fraction of a slice it fills."""

    def shingle_chunk(chunk: pa.Array) -> tuple:
        sets = ShingleSets.of(chunk, similarity.shingle_words)
        return pack_segments(*sets), np.clip(
            sets.sizes() / size.shingles, 1 / size.sets, 1
        )

    sets = add_computed_columns(
        candidates, sanitize_text(), "shingles binary, weight double", shingle_chunk
    )
    return sets.select("node", "home", "weight", "shingles")


def _slice(nodes: DataFrame, group_col: str, store: Store) -> DataFrame:
    """Hash-partition each group's nodes into as many ``slices`` as their total weight requires."""
    slice_counts = store(
        nodes.groupBy(group_col).agg(F.ceil(F.sum("weight")).alias("slices"))
    )
    return nodes.join(slice_counts, group_col).withColumn(
        "slice", _hash_to_slice("slices")
    )


def _compare_within_clusters(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Compare nodes within clusters. Return each node's subcluster (``party``) and the edges found."""
    assignments = sets.select("node", "home", "weight")
    subclusters = []
    edges = []
    for iteration in range(_MOVES + 1):
        sliced = store(_slice(assignments, "home", store))
        edges.append(store(_link(_assign_cluster_cells(sliced), sets, similarity)))
        current_subclusters = _split_into_subclusters(sliced, edges[-1], iteration)
        new_clusters = store(_reassign_unmatched_nodes(current_subclusters, edges[-1]))
        if iteration == _MOVES or new_clusters.isEmpty():
            break
        subclusters.append(
            current_subclusters.join(new_clusters, "party", "anti").select(
                current_subclusters.columns
            )
        )
        reassigned = store(current_subclusters).join(new_clusters, "party")
        assignments = store(reassigned.select("node", "home", "weight"))
    all_subclusters = reduce(DataFrame.union, subclusters, current_subclusters).drop(
        "slices"
    )
    return store(_slice(all_subclusters, "party", store)), reduce(
        DataFrame.union, edges
    )


def _assign_cluster_cells(sliced: DataFrame) -> DataFrame:
    centers = sliced.select(F.col("home").alias("node"), "home", "slice")
    cell_members = sliced.select("node", "home", "slice").union(centers).distinct()
    is_center = (F.col("node") == F.col("home")).alias("leads")
    return cell_members.select(
        F.xxhash64("home", "slice").alias("cell"), "node", is_center
    )


def _split_into_subclusters(
    sliced: DataFrame, cluster_edges: DataFrame, iteration: int
) -> DataFrame:
    """Split each cluster into unmatched nodes and ``settled`` nodes.

    Settled nodes need no further comparison with each other.
    """
    linked = cluster_edges.toDF("node", "home").withColumn("linked", F.lit(True))
    is_settled = F.expr("slices = 1 OR node = home OR linked IS TRUE").alias("settled")
    joined = sliced.join(linked, ["node", "home"], "left")
    subcluster = F.struct("home", F.lit(iteration).alias("move"), is_settled).alias(
        "party"
    )
    return joined.select("node", "weight", "slices", subcluster)


def _reassign_unmatched_nodes(
    subclusters: DataFrame, cluster_edges: DataFrame
) -> DataFrame:
    """Pick a new center for the unmatched nodes of each oversized cluster.

    The new center is the node with the largest total weight connected to it within a cell.
    """
    unmatched = subclusters.where(
        ~F.col("party.settled") & (F.col("slices") > _CROWDED_SLICES)
    )
    by_component = unmatched.join(cluster_edges, "node").groupBy("party", "first")
    large_components = by_component.agg(F.sum("weight").alias("weight")).where(
        f"weight >= {_FAMILY_WEIGHT}"
    )
    return large_components.groupBy("party").agg(
        F.max(F.struct("weight", "first"))["first"].alias("home")
    )


def _build_comparison_groups(
    subclusters: DataFrame, bucket_members: DataFrame, store: Store
) -> DataFrame:
    """Return the nodes of each comparison group (``meeting``).

    A group has a host side and a guest side, and every guest must be compared with every host.
    When two subclusters share a bucket, the larger is the host and the smaller is the guest. A
    subcluster of unmatched nodes is also compared with itself.
    """
    bucket_subclusters = store(
        bucket_members.join(subclusters, "node")
        .select("bucket", "party", "slices")
        .distinct()
    )
    hosts = bucket_subclusters.toDF("bucket", "host", "slices")
    guests = bucket_subclusters.toDF("bucket", "party", "own")
    is_smaller = F.struct("own", "party") < F.struct("slices", "host")
    needs_self_comparison = (F.col("party") == F.col("host")) & ~F.col("party.settled")
    pairs = hosts.join(guests, "bucket").where(is_smaller | needs_self_comparison)
    sides = F.stack(F.lit(2), "host", F.lit(True), "party", F.lit(False)).alias(
        "party", "is_host"
    )
    group_members = store(
        pairs.select(F.xxhash64("host").alias("meeting"), sides).distinct()
    )
    return subclusters.join(group_members, "party").select(
        "meeting", "node", "weight", "is_host"
    )


def _build_remaining_cells(
    comparison_groups: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Build cells that cover every host-guest pair that could match, pruning oversized groups."""
    is_oversized = F.least("host_slices", "guest_slices") > _CROWDED_SLICES
    sizes = store(_comparison_group_sizes(comparison_groups))
    cells = []
    for pooled in (True, False):
        if sizes.where(is_oversized).isEmpty():
            break
        cells.append(
            _assign_comparison_cells(comparison_groups, sizes.where(~is_oversized))
        )
        oversized = comparison_groups.join(sizes.where(is_oversized), "meeting", "semi")
        comparison_groups = store(
            prune_comparison_groups(
                oversized, sets, similarity.percent, store, pooled=pooled
            )
        )
        sizes = store(_comparison_group_sizes(comparison_groups))
    return reduce(
        DataFrame.union, cells, _assign_comparison_cells(comparison_groups, sizes)
    )


def _comparison_group_sizes(comparison_groups: DataFrame) -> DataFrame:
    sides = {"host_slices": F.col("is_host"), "guest_slices": ~F.col("is_host")}
    return comparison_groups.groupBy("meeting").agg(
        *(
            F.ceil(F.sum(F.when(side, F.col("weight")))).alias(name)
            for name, side in sides.items()
        )
    )


def _assign_comparison_cells(
    comparison_groups: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Assign nodes to cells, with one cell per host slice and guest slice pair in each group."""
    with_sizes = comparison_groups.join(sizes.dropna(), "meeting")
    hosts = with_sizes.where("is_host").select(
        "node",
        "meeting",
        _hash_to_slice("host_slices"),
        _explode_slices("guest_slices"),
    )
    guests = with_sizes.where("NOT is_host").select(
        "node",
        "meeting",
        _explode_slices("host_slices"),
        _hash_to_slice("guest_slices"),
    )
    cell_members = hosts.union(guests).toDF(
        "node", "meeting", "host_slice", "guest_slice"
    )
    cell = F.xxhash64("meeting", "host_slice", "guest_slice").alias("cell")
    return cell_members.select(cell, "node", F.lit(False).alias("leads"))


def _link(cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return an edge from each node to the first node of its connected component within a cell.

    The cluster center (``leads``) sorts first.
    """

    def link_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("leads", "descending"), ("node", "ascending")])
        cell_sets = ShingleSets(*unpack_segments(cell["shingles"], np.uint64))
        nodes = cell["node"].to_numpy()
        roots = nodes[cell_sets.first_connected(similarity.percent)]
        return pa.table({"node": nodes[nodes != roots], "first": roots[nodes != roots]})

    cells_with_shingles = cells.join(sets.select("node", "shingles"), "node")
    return cells_with_shingles.groupBy("cell").applyInArrow(
        link_cell, "node long, first long"
    )


def _select_canonical_documents(
    nodes: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Map each ``digest`` to the smallest document key in its connected component."""
    # Only edge targets become vertices, which keeps the graph far smaller than the full edge list.
    memberships = edges.select(
        "first", F.explode(F.array("node", "first")).alias("node")
    )
    root_components = store(
        connected_components(memberships).selectExpr("member AS first", "component")
    )
    node_roots = store(memberships.groupBy("node").agg(F.min("first").alias("first")))
    joined = node_roots.join(root_components, "first", "left")
    components = joined.select(
        "node", F.coalesce("component", "first").alias("component")
    )
    labeled = store(
        nodes.join(components, "node", "left").select(
            "digest", "key", F.coalesce("component", "node").alias("component")
        )
    )
    canonical_keys = store(
        labeled.groupBy("component").agg(_min_document_key("key").alias("keeper"))
    )
    return labeled.join(canonical_keys, "component").select("digest", "keeper")


def _min_document_key(key: str) -> Column:
    return F.min(F.struct(F.col(key)["doc_id"].isNull(), key))[key]


def _hash_to_slice(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(slice_count_col))


def _explode_slices(slice_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(slice_count_col) - 1))
