"""Queries that run the corpus operators on a data directory, with reference SQL for testing."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.bpe import BytePairCodec
from fleetledger.llm.documents import lower_ascii
from fleetledger.llm.exact_dedup import find_exact_duplicates
from fleetledger.llm.html_extraction import ContentModel
from fleetledger.llm.language_id import LanguageIdentifier
from fleetledger.llm.language_model import score_texts
from fleetledger.llm.minmax_hashing import SimilarityConfig
from fleetledger.llm.mixing import Mixture, schedule_sources
from fleetledger.llm.near_dedup import find_near_duplicates
from fleetledger.llm.quality import QualityClassifier
from fleetledger.llm.token_counts import count_tokens, read_word_pieces
from fleetledger.llm.vector_search import quantize, top_inner_products

BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    return score_texts(read_corpus(spark, data_dir), ~_is_holdout(2, of=7)).select(
        "doc_id",
        (~F.col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every twentieth embedding by quantized inner product."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors_df, F.col("vec_id") % 20 == 0, k=20)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT query.vec_id AS query_id, other.vec_id,
               list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
        WHERE query.vec_id % 20 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 20
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    docs_df = read_corpus(spark, data_dir).withColumn("text_sha256", digest)
    groups_df = find_exact_duplicates(docs_df)
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
    WITH normalised AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz') AS content
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
           sha256(content) AS text_sha256
    FROM normalised WINDOW same AS (PARTITION BY content)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a stream that weights sources by the square root of their size."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "source")
    return schedule_sources(docs_df, Mixture.tempered(docs_df))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    docs_df = read_corpus(spark, data_dir).withColumn("held_out", _is_holdout(2, of=4))
    predictions_df = LanguageIdentifier.train(docs_df.where("NOT held_out")).identify(
        docs_df
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text with a model trained on pages that have article markup."""
    pages_df = read_corpus(spark, data_dir, "pages")
    extracted_df = (
        ContentModel.train(pages_df).extract(pages_df).select("page_id", "url", "text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a model trained on 2/3 of the labels."""
    is_holdout = _is_holdout(1, of=3)
    docs_df = read_corpus(spark, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels")
    scored_df = QualityClassifier.train(docs_df, labels_df.where(~is_holdout)).score(
        docs_df
    )
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    vocab = read_word_pieces(tokenizer_path(WORD_PIECE_FILE))
    counts_df = count_tokens(read_corpus(spark, data_dir), vocab)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(BPE_FILE))
    return codec.round_trip(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% similarity of three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    components_df = find_near_duplicates(read_corpus(spark, data_dir), config)
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def _is_holdout(fold: int, of: int) -> Column:
    """Return whether the row is in the holdout fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
