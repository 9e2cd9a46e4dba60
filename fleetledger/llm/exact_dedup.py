"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, and a sort assigns equal blocks the same integer content ID.
Adjacent IDs are then paired and the pairs assigned IDs in the same way, until one ID remains for
each text (Karp, Miller and Rosenberg, 1972). IDs come from comparing contents, so different texts
never collide; hashes are only used for partitioning.

The text is shuffled once, in rows of bounded size. Each subsequent level halves the number of IDs
per text and contains only the texts that still have more than one.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.documents import (
    join_document_results,
    document_key,
    lower_ascii,
    join_document_results_deduplicated,
)
from fleetledger.llm.workspace import Store, store_result, workspace

BLOCK_BYTES = 1_024

# To avoid skew, frequent contents are detected on a sample and assigned IDs via a broadcast join.
# All others, including frequent contents beyond MAX_FREQUENT, get their IDs from the sort.
SAMPLE_SHARE = 1 / 8
FREQUENT_IN_SAMPLE = 16
MAX_FREQUENT = 4_096

# A content ID packs the level, the bucket, and the content's rank within that bucket.
_BUCKETS = 1 << 22
_BUCKET_SHIFT, _LEVEL_SHIFT = 32, 56

Normaliser = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = lower_ascii, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``identity``, ``keep_id``, ``group_size`` and ``kept`` to every document.

    Documents share an ``identity`` if and only if their normalised texts are equal, with null
    treated as empty. ``keep_id`` is the largest id in the group, or null if all ids are null.
    Repeated rows each count towards ``group_size``, and ``kept`` is true for every row whose id
    matches ``keep_id``.
    """
    groups = _find_duplicate_groups(docs, normalise, block_bytes).withColumn(
        "keep_id", F.col("keeper.doc_id")
    )
    is_kept = F.col("key.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return join_document_results(
        docs, groups.select("key", "identity", "keep_id", "group_size", is_kept)
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = lower_ascii, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate by normalised text, keeping exactly one row with the largest id per text."""
    groups = _find_duplicate_groups(docs, normalise, block_bytes)
    return join_document_results_deduplicated(
        docs, groups.where(F.col("key") == F.col("keeper")).select("key")
    )


def _find_duplicate_groups(
    docs: DataFrame, normalise: Normaliser, block_bytes: int
) -> DataFrame:
    """Return ``identity``, ``keeper`` and ``group_size`` for each document ``key``."""
    if block_bytes < 1:
        raise ValueError("A block must have at least one byte")
    content = normalise(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast(
        "binary"
    )

    def to_blocks(df: DataFrame) -> DataFrame:
        encoded = df.select(document_key().alias("key"), content.alias("content"))
        return _split_into_blocks(encoded, block_bytes)

    with workspace(docs.sparkSession, "block-names") as store:
        content_ids = _assign_content_ids(
            to_blocks(docs), to_blocks(docs.sample(SAMPLE_SHARE, seed=0)), level=0
        )
        identities = _compute_text_identities(content_ids, store)
        groups = identities.groupBy("identity").agg(
            F.max("key").alias("keeper"), F.sum("copies").alias("group_size")
        )
        joined = identities.join(
            store(groups.where("group_size > 1")), "identity", "left"
        )
        result = joined.select(
            "key",
            "identity",
            F.coalesce("keeper", "key").alias("keeper"),
            F.coalesce("group_size", "copies").alias("group_size"),
        )
        return store_result(result, "exact-duplicates")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``width`` rows, one per block. An empty text yields one empty block."""
    num_blocks = F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1)).cast(
        "int"
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.substring("content", i * block_bytes + 1, F.lit(block_bytes)),
    )
    return texts.withColumn("width", num_blocks).select(
        "key",
        "width",
        F.lit(1).alias("copies"),
        F.posexplode(blocks).alias("position", "content"),
    )


def _compute_text_identities(content_ids: DataFrame, store: Store) -> DataFrame:
    """Pair adjacent IDs and assign new ones until each text has a single ID, its ``identity``."""
    levels = [store(_pair_adjacent_ids(content_ids))]
    (max_width,) = levels[0].agg(F.max("width")).first()
    for level in range(1, ((max_width or 1) - 1).bit_length() + 1):
        pairs = (
            levels[-1]
            .where("width > 1")
            .withColumn("width", F.ceil(F.col("width") / 2))
        )
        levels.append(
            store(
                _pair_adjacent_ids(
                    _assign_content_ids(
                        pairs, pairs.sample(SAMPLE_SHARE, seed=level), level
                    )
                )
            )
        )
    fully_reduced = reduce(DataFrame.union, levels).where("width = 1")
    return fully_reduced.select(
        "key", F.col("content.left").alias("identity"), "copies"
    )


def _assign_content_ids(blocks: DataFrame, sample: DataFrame, level: int) -> DataFrame:
    """Replace each block's ``content`` with an ID (column ``name``) shared only by equal contents."""
    hot_keys = (
        sample.groupBy("content")
        .count()
        .where(F.col("count") >= FREQUENT_IN_SAMPLE)
        .orderBy(F.desc("count"), "content")
        .limit(MAX_FREQUENT)
        .agg(F.sort_array(F.collect_list("content")).alias("contents"))
        .select(F.posexplode("contents").alias("listed", "content"))
    )
    is_hot_key = F.col("listed").isNotNull()
    salt = F.xxhash64("key", "position", F.spark_partition_id())
    partition_hash = F.when(is_hot_key, salt).otherwise(F.xxhash64("content"))
    bucketed = (
        blocks.join(F.broadcast(hot_keys), "content", "left")
        .withColumn("bucket", F.pmod(partition_hash, F.lit(_BUCKETS)))
        .withColumn("content", F.when(~is_hot_key, F.col("content")))
    )
    bucket_window = Window.partitionBy("bucket").orderBy("content")
    rank = F.coalesce("listed", F.dense_rank().over(bucket_window))
    bucket = F.when(is_hot_key, _BUCKETS).otherwise(F.col("bucket"))
    content_id = F.shiftleft(bucket, _BUCKET_SHIFT) + rank + (level << _LEVEL_SHIFT)
    return bucketed.select(
        "key", "width", "copies", "position", content_id.alias("name")
    )


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Group adjacent IDs into ``(left, right)`` pairs; an unpaired last ID has a null ``right``."""
    is_left = F.col("position") % 2 == 0
    return content_ids.groupBy(
        "key", "width", F.shiftright("position", 1).alias("position")
    ).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.struct(
            F.max(F.when(is_left, F.col("name"))).alias("left"),
            F.max(F.when(~is_left, F.col("name"))).alias("right"),
        ).alias("content"),
    )
