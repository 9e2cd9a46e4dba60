"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.llm.bpe import BytePairCodec
from fleetledger.llm.exact_dedup import drop_exact_duplicates
from fleetledger.llm.language_id import LanguageIdentifier
from fleetledger.llm.mixing import Mixture, mix_sources
from fleetledger.llm.near_dedup import drop_near_duplicates
from fleetledger.llm.queries import BPE_FILE, read_corpus, tokenizer_path
from fleetledger.llm.workspace import store_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that do not match any language labelled in the corpus."""
    return LanguageIdentifier.train(docs).drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the root of their size, until all are exhausted."""
    return mix_sources(docs, Mixture.tempered(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, token count and decoded text for each document."""
    return BytePairCodec(tokenizer_path(BPE_FILE)).round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_result(stage(spark, docs, sf_dir), name)
    return docs
