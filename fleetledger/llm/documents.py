"""Column expressions and joins shared by the document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is much faster than ``translate`` and gives the same result for ASCII-only text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def document_key() -> Column:
    """Build a deterministic join key from id and text hash, as ids may be null or duplicated."""
    # Match the stored key's type exactly; a mismatch would add a second shuffle to the join.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, hash: long>"
    )


def join_document_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join ``results_df``, which has one row per document ``key``, onto the documents."""
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, document_key()).drop(
        *results_df.drop("key").columns
    )
    return keyed_df.join(results_df.withColumnRenamed("key", key_col), key_col).drop(
        key_col
    )


def join_document_results_deduplicated(
    docs: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Like :func:`join_document_results`, but deduplicate the documents by id and text first."""
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, document_key()).drop(
        *results_df.drop("key").columns
    )
    return (
        keyed_df.dropDuplicates([key_col])
        .join(results_df.withColumnRenamed("key", key_col), key_col)
        .drop(key_col)
    )
