from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from fleetledger.llm.batches import BatchMemoizer, chunk_slices
from fleetledger.llm.examples import sample_per_label, limit_bytes_per_label
from fleetledger.llm.token_counts import count_tokens
from fleetledger.llm.workspace import store_result, workspace
from tests.support import collect_multiset, get_executed_plan


def test_chunks_are_bounded_and_never_split_a_text():
    texts = pa.array(["aa", "bb", "c" * 9, "", "d"])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 4)]
    assert chunks == [["aa", "bb"], ["c" * 9], ["", "d"]]


def test_memoizer_clears_cache_when_full():
    calls = []
    cached_double = BatchMemoizer(
        lambda numbers: calls.append(numbers) or [2 * n for n in numbers], capacity=3
    )
    assert [cached_double(numbers) for numbers in ([1, 2], [2, 3], [1])] == [
        [2, 4],
        [4, 6],
        [2],
    ]
    assert calls == [[1, 2], [3], [1]]


def test_invalid_utf8_is_replaced_and_filter_does_not_reevaluate_udf(spark):
    # These bytes are deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr("cast(X'61FF2061' AS string) AS text")
    counts_df = (
        count_tokens(docs, ["a"]).where("n_unknown = 1").select("n_words", "n_tokens")
    )
    assert collect_multiset(counts_df) == {(2, 2): 1}
    assert get_executed_plan(counts_df).count("ArrowEvalPython") == 1


def test_sampling_is_bounded_per_label_and_deterministic(spark):
    df = spark.range(3_000).selectExpr(
        "int(id < 5) AS label", "string(1000 + id % 2000) AS text"
    )
    sample_df = sample_per_label(df, "text", limit=100, max_labels=2)
    assert collect_multiset(sample_df.select("label")) == {(0,): 100, (1,): 5}
    assert collect_multiset(sample_df) == collect_multiset(
        sample_per_label(df.repartition(2), "text", 100, 2)
    )
    assert collect_multiset(
        limit_bytes_per_label(sample_df, "text", 42).select("label")
    ) == {(0,): 10, (1,): 5}


def test_workspace_cleanup_preserves_stored_result(spark):
    with workspace(spark, "trial") as store:
        intermediate_df = store(spark.range(3))
        stored_file = Path(urlparse(intermediate_df.inputFiles()[0]).path)
        result_df = store_result(intermediate_df, "trial-result")
        assert stored_file.exists()
    assert not stored_file.exists()
    assert result_df.count() == 3
