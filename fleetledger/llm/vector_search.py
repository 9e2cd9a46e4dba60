"""Exact top-k inner product search, using one KD-tree per shard of vectors.

Each task processes one shard and one query block, both of bounded size. Shards are searched in
geometrically growing batches, and each batch uses the k-th best score so far as its pruning
threshold. Most shards can therefore prune from the root node onward and return very few hits.
"""

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.workspace import store_result, workspace

LEAF_ROWS = 128
WAVE_GROWTH = 16

_HITS = ("query_row", "query_id", "row", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    *,
    shard_rows: int = 1 << 14,
    query_rows: int = 1 << 12,
) -> DataFrame:
    """Find the ``k`` other rows with the highest inner product for each ``is_query`` row.

    ``vectors`` has a ``vec_id`` and an integer ``vector``; see :func:`quantize`. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id.
    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded.
    Rows with duplicate ids are treated as separate queries and can match each other. Returned
    scores must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    valid_df = vectors.where(is_valid).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
        is_query.alias("is_query"),
    )
    with workspace(vectors.sparkSession, "vector-search") as store:
        rows = store(valid_df)
        n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
        n_shards = max(math.ceil(n_rows / shard_rows), 1)
        blocks = max(math.ceil(n_queries / query_rows), 1)
        points = rows.drop("is_query").withColumn(
            "shard", _hash_partition("row", n_shards)
        )
        queries = rows.where("is_query").select(
            F.col("row").alias("query_row"),
            F.col("vec_id").alias("query_id"),
            F.col("vector").alias("query"),
            _hash_partition("row", blocks).alias("block"),
        )
        initial_queries = queries.withColumn("floor", F.lit(None).cast("long"))
        top_k, n_searched = (
            _top_k_per_query(
                _search_shards(points, initial_queries, range(1), blocks, k), k
            ),
            1,
        )
        while n_searched < n_shards:
            top_k, shard_ids = store(top_k), range(
                n_searched, min(n_searched * WAVE_GROWTH, n_shards)
            )
            min_scores = top_k.where(F.col("rank") == k).selectExpr(
                "query_row", "score AS floor"
            )
            hits = _search_shards(
                points,
                queries.join(min_scores, "query_row", "left"),
                shard_ids,
                blocks,
                k,
            )
            top_k, n_searched = (
                _top_k_per_query(hits.union(top_k.select(*_HITS)), k),
                shard_ids.stop,
            )
        return store_result(
            top_k.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


class Box(NamedTuple):
    """A KD-tree node: the minimum bounding box of its rows, and two children unless it is a leaf."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    halves: tuple["Box", ...]

    @classmethod
    def around(
        cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "Box":
        """Build a KD-tree over ``rows`` by splitting at the median of the widest dimension.

        A median split keeps the tree balanced even when the points are identical.
        """
        node_points = points[rows]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(rows) <= leaf_rows:
            return cls(low, high, rows, ())
        middle = len(rows) // 2
        parts = np.split(
            rows[np.argpartition(node_points[:, np.argmax(high - low)], middle)],
            [middle],
        )
        return cls(
            low,
            high,
            rows,
            tuple(cls.around(points, part, leaf_rows) for part in parts),
        )

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the box."""
        return queries @ self.low + np.maximum(queries, 0) @ (self.high - self.low)


class TreeSearch:
    """Best-first search of one KD-tree for a block of queries, with per-query pruning.

    For each query, ``excluded_rows`` holds the row to skip (its self-match) and ``min_scores``
    the minimum score of a hit. Ties are broken by the lower row index.
    """

    def __init__(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        min_scores: list,
        k: int,
    ) -> None:
        max_abs = [
            max(int(matrix.max()), -int(matrix.min())) for matrix in (points, queries)
        ]
        score_limit = points.shape[1] * max_abs[0] * max_abs[1] + 1
        # float64 multiplies fastest and is exact up to 2^53. Above that, fall back to Python ints.
        fits_native = 4 * score_limit < 1 << 53 and score_limit * len(points) < 1 << 62
        compute_dtype, self._whole = (
            (np.float64, np.int64) if fits_native else (object, object)
        )
        self._points = points.astype(compute_dtype)
        self._queries = queries.astype(compute_dtype)
        self._own = excluded_rows
        self._kth = np.array(
            [-score_limit if score is None else score for score in min_scores],
            self._whole,
        )
        # Each hit is packed into one integer that sorts by score, then by descending row index.
        self._no_hit = -score_limit * len(points)
        self._hits = np.full((len(queries), k), self._no_hit, self._whole)
        self.products = 0

    def run(
        self, leaf_rows: int = LEAF_ROWS
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query index, row index and score of every hit."""
        n = len(self._points)
        all_queries = np.arange(len(self._queries))
        tie_breaker = count()
        root = Box.around(self._points, np.arange(n), leaf_rows)
        frontier = [
            (False, 0, next(tie_breaker), root, all_queries, root.bounds(self._queries))
        ]
        while frontier:
            is_deferred, _, _, node, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[bounds >= self._kth[query_idx]]
            if not node.halves:
                self._scan(node.rows, query_idx)
                continue
            left, right = (
                child.bounds(self._queries[query_idx]) for child in node.halves
            )
            # Each query visits the child with the higher bound first, to get a k-th score early.
            children = zip(node.halves, (left, right), (left < right, left >= right))
            for child, bounds, is_worse in children:
                for defer in (False, True):
                    mask = (is_worse | is_deferred) == defer
                    if mask.any():
                        priority = (defer, -bounds[mask].max(), next(tie_breaker))
                        heapq.heappush(
                            frontier, (*priority, child, query_idx[mask], bounds[mask])
                        )
        is_hit = (self._hits != self._no_hit) & (self._hits // n >= self._kth[:, None])
        hits = self._hits[is_hit]
        rows = (n - 1 - hits % n).astype(np.int64)
        scores = (hits // n).astype(np.int64)
        return np.nonzero(is_hit)[0], rows, scores

    def _scan(self, rows: np.ndarray, query_idx: np.ndarray) -> None:
        n, k = len(self._points), self._hits.shape[1]
        scores = self._queries[query_idx] @ self._points[rows].T
        self.products += scores.size
        has_candidate = scores.max(axis=1) >= self._kth[query_idx]
        query_idx = query_idx[has_candidate]
        hits = scores[has_candidate].astype(self._whole) * n + (n - 1 - rows)
        hits[self._own[query_idx, None] == rows] = self._no_hit
        top_k = np.partition(np.hstack([self._hits[query_idx], hits]), -k, axis=1)[
            :, -k:
        ]
        self._hits[query_idx] = top_k
        self._kth[query_idx] = np.maximum(self._kth[query_idx], top_k[:, 0] // n)


def _search_shards(
    points: DataFrame, queries: DataFrame, shard_ids: range, blocks: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` hits per shard, omitting scores below its ``floor``."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table({name: pa.array([], pa.int64()) for name in _HITS})
        shard = shard.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        excluded_rows = (
            pc.index_in(block["query_row"], shard["row"]).fill_null(-1).to_numpy()
        )
        matrices = _to_matrices(shard["vector"], block["query"])
        query_idx, rows, scores = TreeSearch(
            *matrices, excluded_rows, block["floor"].to_pylist(), k
        ).run()
        query_keys = block.select(["query_row", "query_id"]).take(query_idx)
        match_keys = shard.select(["row", "vec_id"]).take(rows)
        return pa.table([*query_keys.columns, *match_keys.columns, scores], _HITS)

    shards = points.where(F.col("shard").between(shard_ids[0], shard_ids[-1]))
    shards = shards.withColumn("block", _explode_range(range(blocks))).groupBy(
        "shard", "block"
    )
    query_blocks = queries.withColumn("shard", _explode_range(shard_ids)).groupBy(
        "shard", "block"
    )
    return shards.cogroup(query_blocks).applyInArrow(
        search_shard, ", ".join(f"{n} long" for n in _HITS)
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [
        np.zeros((len(row_lengths), width), np.int64) for row_lengths in lengths
    ]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _hash_partition(name: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(name, F.lit(n_partitions)), F.lit(n_partitions)).cast(
        "int"
    )


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))
