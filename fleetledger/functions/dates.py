"""Date and time expressions that are independent of the session time zone and ANSI mode."""

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.text import column, is_null_or_empty, quote_name, quote_text

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def iso_date_sql(name: str, *, strict: bool = False) -> str:
    """Build SQL that parses a string column as a date in exactly ``yyyy-MM-dd`` format.

    Null and empty strings yield null. Malformed values yield null, or raise an error if
    ``strict`` is set. The format is validated first because a plain cast accepts ``2024``.
    """
    col_sql = quote_name(name)
    format_check = f"length({col_sql}) = 10 AND {col_sql} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    parsed_sql = f"CASE WHEN {format_check} THEN try_cast({col_sql} AS DATE) END"
    return _raise_if_unparsed_sql(parsed_sql, name) if strict else parsed_sql


def date_sql(name: str, formats: Sequence[str] = (), *, strict: bool = False) -> str:
    """Build SQL that parses a string column as a date using the first matching format.

    Formats consist of ``yyyy``, ``MM``, ``MMM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal
    characters. The trimmed value must match in full and be a valid date; time fields are
    validated and then discarded. Falls back to :func:`iso_date_sql` if no formats are given.
    """
    if not formats:
        return iso_date_sql(name, strict=strict)
    parse_exprs = (
        _parse_date_format_sql(f"trim({quote_name(name)})", fmt) for fmt in formats
    )
    parsed_sql = f"coalesce({', '.join(parse_exprs)})"
    return _raise_if_unparsed_sql(parsed_sql, name) if strict else parsed_sql


def parse_iso_date(name: str) -> Column:
    """Parse a string column as a date; null unless it is a valid ``yyyy-MM-dd`` date."""
    return F.expr(iso_date_sql(name))


def is_malformed_date(name: str) -> Column:
    """Check whether the column holds a non-empty value that strict ISO parsing would reject."""
    return ~is_null_or_empty(column(name)) & parse_iso_date(name).isNull()


def completed_years(start: Column, as_of: date) -> Column:
    """Return the number of full years from ``start`` to ``as_of``; null if ``start`` is later."""
    before_anniversary = (
        F.month(start) * 100 + F.day(start) > as_of.month * 100 + as_of.day
    )
    return F.when(
        start <= as_of, as_of.year - F.year(start) - before_anniversary.cast("int")
    )


def period_index(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), F.lit(period_micros)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of the given day in UTC."""
    return F.lit(datetime.combine(day, time.min, UTC))


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        period_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)


def date_range(
    spark: SparkSession, start_date: date, end_date: date, name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(name)
    )


def _parse_date_format_sql(value_sql: str, fmt: str) -> str:
    """Build SQL that parses one date format, extracting its fixed-width fields by position."""
    fields = list(re.finditer("|".join([*_FIELD_PATTERNS, "."]), fmt))
    field_sql = {
        field[0]: f"substr({value_sql}, {field.start() + 1}, {len(field[0])})"
        for field in fields
    }
    if "MMM" in field_sql:
        field_sql["MM"] = (
            f"string(find_in_set(lower({field_sql['MMM']}), {quote_text(_MONTHS)}))"
        )
    if not field_sql.keys() >= {"yyyy", "MM", "dd"}:
        raise ValueError(f"The date format {fmt!r} needs a year, a month and a day")
    pattern = "".join(
        _FIELD_PATTERNS.get(field[0], re.escape(field[0])) for field in fields
    )
    cast_sql = f"try_cast(concat_ws('-', {field_sql['yyyy']}, {field_sql['MM']}, {field_sql['dd']}) AS DATE)"
    anchored_pattern = quote_text(rf"\A{pattern}\z")
    return f"CASE WHEN {value_sql} RLIKE {anchored_pattern} THEN {cast_sql} END"


def _raise_if_unparsed_sql(parsed_sql: str, name: str) -> str:
    col_sql = quote_name(name)
    message_sql = f"concat({quote_text(f'Malformed date in {name}: ')}, {col_sql})"
    return f"coalesce({parsed_sql}, CASE WHEN {col_sql} <> '' THEN raise_error({message_sql}) END)"
