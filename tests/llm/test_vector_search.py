import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import vector_search
from fleetledger.llm.vector_search import Box, TreeSearch, quantize, top_inner_products
from tests.llm.texts import with_clashing_columns
from tests.support import collect_multiset, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows, is_query, k):
    expected = Counter()
    for query_index, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = rows[:query_index] + rows[query_index + 1 :]
            scored = sorted(
                (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates
            )
            expected.update(
                (query_id, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)
            )
    return expected


def test_multi_round_sharded_search_matches_brute_force_with_ties_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "WAVE_GROWTH", 2)
    points = np.random.default_rng(0).integers(-3, 4, (900, 4))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = with_clashing_columns(table(spark, VECTOR_SCHEMA, rows))
    result_df = top_inner_products(
        vectors_df, F.col("vec_id") % 20 == 0, 7, shard_rows=200, query_rows=16
    )
    assert collect_multiset(result_df) == brute_force_knn(
        rows, lambda vec_id: vec_id % 20 == 0, 7
    )


def test_search_handles_edge_case_vectors_and_skips_nulls(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [5]),
        (2, []),
        (3, [-1, -1, 9]),
        (5, [2**58 + 1, 0]),
    ]
    vectors_df = table(
        spark, VECTOR_SCHEMA, [*valid_rows, (4, None), (6, [1, None]), (None, [9, 9])]
    )
    result_df = top_inner_products(vectors_df, F.col("vec_id") % 2 == 0, 20)
    assert collect_multiset(result_df) == brute_force_knn(
        valid_rows, lambda vec_id: vec_id % 2 == 0, 20
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [math.nan], [-math.inf], [math.inf], [None], None, []]
    vectors_df = table(spark, "vector array<float>", [(row,) for row in rows])
    quantized = [
        row[0] for row in vectors_df.select(quantize(F.col("vector"), 64)).collect()
    ]
    assert quantized == [[32, -1], None, None, None, None, None, []]


def test_bounding_boxes_are_tight_and_split_at_median():
    points = np.random.default_rng(1).normal(size=(101, 3))
    boxes = [Box.around(points, np.arange(101), leaf_rows=8)]
    for box in boxes:
        assert np.array_equal(box.low, points[box.rows].min(axis=0))
        assert np.array_equal(box.high, points[box.rows].max(axis=0))
        assert (
            len(box.halves[0].rows) == len(box.rows) // 2
            if box.halves
            else len(box.rows) <= 8
        )
        boxes.extend(box.halves)


@pytest.mark.parametrize(("floor", "most_work"), [(None, 0.05), (10**7, 0)])
def test_tree_search_prunes_boxes_below_score_threshold(floor, most_work):
    rng = np.random.default_rng(2)
    points = rng.integers(-999, 999, (20_000, 3))
    queries = rng.integers(-999, 999, (50, 3))
    search = TreeSearch(points, queries, np.full(50, -1), [floor] * 50, k=5)
    _, _, scores = search.run(leaf_rows=32)
    top_scores = np.sort(queries @ points.T)[:, -5:]
    assert sorted(scores) == sorted(top_scores[top_scores >= (floor or 0)])
    assert search.products <= most_work * len(points) * len(queries)
