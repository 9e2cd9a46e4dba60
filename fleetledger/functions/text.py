"""String expressions and helpers for quoting identifiers and literals in generated SQL."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null in CSV input: the empty string and the missing-value markers
# written by spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def quote_name(name: str) -> str:
    """Quote a column or table name as a Spark SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in_list(values: Iterable[str]) -> str:
    """Format strings as the value list of a SQL ``IN`` clause."""
    return "(" + ", ".join(map(quote_text, values)) + ")"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col(quote_name(name))


def missing_to_null(name: str) -> Column:
    """Replace ``MISSING_TOKENS`` in the column with null, leaving other values unchanged."""
    col_sql = quote_name(name)
    return F.expr(
        f"CASE WHEN {col_sql} NOT IN {sql_in_list(MISSING_TOKENS)} THEN {col_sql} END"
    )


def is_null_or_empty(text: Column) -> Column:
    """Check whether the string is null or empty. Whitespace-only strings are not empty."""
    return text.isNull() | (text == "")


def is_integer_text(text: Column) -> Column:
    """Check whether the string is an integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column) -> Column:
    """Check whether the string is a decimal number, with an optional sign and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def is_boolean_text(text: Column) -> Column:
    """Check whether the string is ``true`` or ``false``, ignoring case."""
    return F.lower(text).isin("true", "false")


def normalize_serial(serial: Column) -> Column:
    """Strip everything but ASCII letters and digits from a serial number and uppercase it."""
    return F.upper(F.regexp_replace(serial, "[^A-Za-z0-9]+", ""))
