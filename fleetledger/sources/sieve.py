"""Prefilter a stored table by the keys of a batch of any size, without shuffling the table.

A semi join shuffles the whole table once the keys are too large to broadcast. Instead, each key
sets a few bits in one of ``WORDS`` words of a blocked Bloom filter, bounding the broadcast size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetledger.functions.text import quote_name
from fleetledger.sources.clustering import BUCKETS, Near
from fleetledger.sources.scratch import new_scratch_path, materialize_as_parquet

# A multiple of BUCKETS, so that a key's bucket can be derived from its word index.
WORDS = 16 * BUCKETS
# Hash offsets that select the bits to set. They avoid the low bits used for the word index.
_BIT_FIELDS = (40, 46, 52)


class Sieve(NamedTuple):
    """A Bloom filter on a key column that keeps all matching rows, plus some false positives.

    Rows with equal keys, including null, are kept or dropped together in every table. The false
    positive rate grows with the number of distinct keys, reaching about 10% at 13 million.
    """

    words: DataFrame
    near: Near

    @classmethod
    def values_of(cls, rows: DataFrame, key: str) -> "Sieve":
        """Build a Bloom filter from the ``key`` values in ``rows``."""
        words = rows.groupBy(_word(key).alias("_word")).agg(
            F.bit_or(_bits(key)).alias("_bits")
        )
        # Collect the buckets as an observed metric of the write: one per row, at most WORDS rows.
        observation = Observation()
        words = words.observe(
            observation, F.collect_set(F.col("_word") % BUCKETS).alias("buckets")
        )
        words = materialize_as_parquet(
            words, new_scratch_path(rows.sparkSession, "sieve")
        )
        return cls(words, Near.among(observation.get["buckets"], key))

    def __call__(self, rows: DataFrame) -> DataFrame:
        word = _word(self.near.key)
        bits = _bits(self.near.key)
        might_contain = (word == F.col("_word")) & (
            bits.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
        return rows.join(F.broadcast(self.words), might_contain, "semi")


def _word(key: str) -> Column:
    return F.expr(f"int(pmod(xxhash64({quote_name(key)}), {WORDS}))")


def _bits(key: str) -> Column:
    positions = (
        f"shiftright(xxhash64({quote_name(key)}), {offset}) & 63"
        for offset in _BIT_FIELDS
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in positions)
    )
