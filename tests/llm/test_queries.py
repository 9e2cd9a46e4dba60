import hashlib
import html
import re
import zlib
from struct import pack

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetledger.llm import queries
from tests.llm.texts import DOCUMENT_SCHEMA
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    data_dir,
    get_executed_plan,
    collect_dicts,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
}

LEADING_COLUMNS = {
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.exact_duplicates: (
        "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string"
    ),
    queries.source_mix: "doc_id:bigint,source:string,target_weight:double",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.word_piece_counts: "doc_id:bigint,n_words:bigint,n_tokens:bigint,n_unknown:bigint",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
}


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


def read_column_by_id(folder, table_name, column):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def held_out(rows, held_out_fold, num_folds):
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold
        )
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(to_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    result = query(spark, str(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert result.collect() == []


def test_nearest_vectors_match_sql(spark, sample):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample), sample, queries.NEAREST_VECTORS_SQL
    )


def test_exact_duplicates_match_sql(spark, sample):
    result_df = queries.exact_duplicates(spark, sample)
    assert_matches_sql(result_df, sample, queries.EXACT_DUPLICATES_SQL)


def test_source_mix_assigns_unique_positions_without_udfs_or_cross_joins(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    assert len({row["position"] for row in collect_dicts(mix_df)}) == len(
        read_column_by_id(sample, "documents", "text")
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(mix_df)
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_set(spark, sample):
    rows = held_out(collect_dicts(queries.language_model_scores(spark, sample)), 2, 7)
    assert (
        sum(row["base_score"] for row in rows) < sum(row["score"] for row in rows) < 0
    )


def test_language_detection_accuracy_on_held_out_set(spark, sample):
    rows = held_out(collect_dicts(queries.document_languages(spark, sample)), 2, 4)
    labels = read_column_by_id(sample, "documents", "lang")
    assert np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in rows]) >= 0.98


def test_quality_classifier_accuracy_on_held_out_set(spark, sample):
    rows = held_out(collect_dicts(queries.quality_scores(spark, sample)), 1, 3)
    labels = read_column_by_id(sample, "labels", "quality")
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in labels
    ]
    assert np.mean(is_correct) >= 0.97


def test_page_texts_extracts_article_content(spark, sample):
    pages = read_column_by_id(sample, "pages", "html")
    rows = collect_dicts(queries.page_texts(spark, sample))
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", pages[row["page_id"]], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n\n".join(filter(None, blocks))
        assert row["n_chars"] == len(row["text"])


def test_bpe_round_trip_digests_match_tokenizers_library(spark):
    folder = data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BPE_FILE))
    texts = read_column_by_id(folder, "documents", "text")
    for row in collect_dicts(queries.bpe_round_trip(spark, folder)):
        ids = tokenizer.encode(texts.pop(row["doc_id"]), add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (
            row["ids_sha256"] == hashlib.sha256(pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert not texts
