import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from fleetledger.llm.workspace import store_result
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_arrow_table, collect_dicts


def test_each_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 150), "xx", "books" if n < 64 else "web")
        for n in range(320)
    ]
    clean_rows += [(None, generate_text(rng, 30_000), None, "web")]
    unknown_lang_rows = [
        (400, generate_text(rng, 80, "αβ γο δε"), None, "web"),
        (401, None),
        (402, "", "xx"),
    ]
    exact_duplicates = [(-1, clean_rows[0][1].upper(), "xx", "web"), clean_rows[1]]
    near_duplicates = [(500, clean_rows[2][1] + " lo", "xx", "web")]
    docs = with_clashing_columns(
        make_documents_df(
            spark, clean_rows + unknown_lang_rows + exact_duplicates + near_duplicates
        )
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, str(tmp_path))
        assert result_df.dtypes == docs.dtypes
        docs = store_result(result_df, name)
        ids_by_stage[name] = Counter(row["doc_id"] for row in collect_dicts(docs))
    tokenized = collect_dicts(corpus_pipeline.tokenize(spark, docs, str(tmp_path)))

    assert ids_by_stage["language_id"] == Counter(
        row[0] for row in clean_rows + exact_duplicates + near_duplicates
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        row[0] for row in clean_rows + near_duplicates
    )
    assert ids_by_stage["near_dedup"] == Counter(row[0] for row in clean_rows)
    source_counts = Counter(row["source"] for row in tokenized)
    assert source_counts == {"books": 64, "web": 257}
    assert ids_by_stage["mix_sources"] == ids_by_stage["near_dedup"]
    assert Counter(row["doc_id"] for row in tokenized) == ids_by_stage["mix_sources"]
    assert all(0 < 4 * row["n_tokens"] == len(row["packed_ids"]) for row in tokenized)


def test_mixing_follows_weights_until_source_is_exhausted_and_keeps_remaining_rows(
    spark, tmp_path
):
    docs = spark.range(320).selectExpr(
        "id AS doc_id", "if(id < 64, 'books', 'web') AS source"
    )
    mixed_rows = collect_dicts(
        corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    )
    expected_blocks = ["web", "books", "web"] * 8 + ["web"] * 16
    assert [row["source"] for row in mixed_rows] == [
        source for source in expected_blocks for _ in range(8)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(to_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-3:] == ["n_tokens", "packed_ids", "decoded"]
    assert result_df.collect() == []
