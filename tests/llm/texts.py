"""Small test corpora and text helpers. All texts, including the edge cases, are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  Two\twords  ",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ",
    "no break space\u0085next\x1cfile",
    "é ́alone 漢字かな 🙂👍🏽",
    "nul\x00inside it's 12,345.67 !!!",
    "echo echo echo echo echo echo",
]

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)
_INTERNAL_COLUMN_NAMES = (
    "key result content position width name bucket node home lane number turn draw part before "
    "count label document score kept identity slot n_tokens"
).split()


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate a text of random words with one to three syllables each."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame with three partitions from (doc_id, text, ...) tuples."""
    return table(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns that collide with internal operator names, plus dotted-name and map columns."""
    clashing_columns = {name: F.lit("mine") for name in _INTERNAL_COLUMN_NAMES}
    return rows.withColumns(
        {
            **clashing_columns,
            "a.b": F.lit(1),
            "tags": F.create_map(F.lit("k"), F.lit(1)),
        }
    )
