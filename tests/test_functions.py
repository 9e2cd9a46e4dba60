from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetledger.functions import dates, draws, numbers, text
from tests.support import collect_dicts, settings, table


def evaluate_expression(spark, data_type, values, expression):
    df = table(spark, f"v {data_type}", [(value,) for value in values])
    return [row["out"] for row in collect_dicts(df.select(expression.alias("out")))]


MALFORMED_DATES = [
    " ",
    "2024",
    "2024-02",
    "2024-02-30",
    "31/12/2022",
    "0000-01-01",
    "2024-1-05 ",
]
MALFORMED_DATES += ["2024-01-05\n", "2024-01-05T00", "+024-01-05"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_date_accepts_only_valid_iso_dates(spark, ansi):
    values = ["2024-02-29", "0001-01-01", "", None, *MALFORMED_DATES]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(spark, "string", values, dates.parse_iso_date("v"))
        malformed = evaluate_expression(
            spark, "string", values, dates.is_malformed_date("v")
        )
    assert parsed == [
        date(2024, 2, 29),
        date(1, 1, 1),
        *[None] * (2 + len(MALFORMED_DATES)),
    ]
    assert malformed == [*[False] * 4, *[True] * len(MALFORMED_DATES)]


def test_strict_date_parsing_allows_missing_values_and_raises_on_malformed(spark):
    strict_expr = F.expr(dates.iso_date_sql("v", strict=True))
    assert evaluate_expression(
        spark, "string", ["2024-01-02", "", None], strict_expr
    ) == [
        date(2024, 1, 2),
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="Malformed date in v: 2024"):
        table(spark, "v string", [("2024",)]).select(strict_expr).collect()


def test_completed_years_increments_on_anniversary(spark):
    start_dates = [
        date(2020, 2, 28),
        date(2020, 2, 29),
        date(2023, 2, 28),
        date(2023, 3, 1),
        None,
    ]
    age = dates.completed_years(F.col("v"), date(2023, 2, 28))
    assert evaluate_expression(spark, "date", start_dates, age) == [3, 2, 0, None, None]


def test_utc_date_and_hour_truncation_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 1, tzinfo=UTC),
    ]
    days = evaluate_expression(
        spark, "timestamp", timestamps, dates.utc_date(F.col("v"))
    )
    hours = evaluate_expression(
        spark, "timestamp", timestamps, dates.truncate_to_utc_hour(F.col("v"))
    )
    assert days == [ts.date() for ts in timestamps]
    assert hours == [ts.replace(minute=0) for ts in timestamps]


def test_date_range_includes_both_ends(spark):
    days_df = dates.date_range(spark, date(2024, 2, 28), date(2024, 3, 1), "day")
    assert [row.day.day for row in days_df.collect()] == [28, 29, 1]


def test_missing_tokens_are_matched_exactly(spark):
    non_missing = [" ", "na", "NA ", "none", "0"]
    values = evaluate_expression(
        spark, "string", [*text.MISSING_TOKENS, *non_missing], text.missing_to_null("v")
    )
    assert values == [*[None] * len(text.MISSING_TOKENS), *non_missing]


def test_is_decimal_text_accepts_only_decimal_literals(spark):
    valid = ["1", "-1.", "+.5", "1.5e-3", "007"]
    invalid = ["", ".", " 1", "1\n", "1d", "1,2", "12..5", "Infinity", "0x1F", "1e"]
    results = evaluate_expression(
        spark, "string", valid + invalid, text.is_decimal_text(F.col("v"))
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    special_chars = "it's a \\ `.`"
    row = spark.sql(
        f"SELECT {text.quote_text(special_chars)} AS {text.quote_name(special_chars)}"
    ).first()
    assert row.asDict() == {special_chars: special_chars}


def test_format_percent(spark):
    formatted = evaluate_expression(
        spark, "double", [3.14, 100.0, None], numbers.format_percent(F.col("v"))
    )
    assert formatted == ["3.1%", "100.0%", None]


def test_uniform_depends_on_seed_salt_and_null_position(spark):
    df = table(spark, "a string, b string", [("x", None), (None, "x")])
    variants = [(1, "p"), (2, "p"), (1, "q")]
    rows = df.select(
        [draws.uniform(*variant, ["a", "b"]) for variant in variants]
    ).collect()
    values = {value for row in rows for value in row}
    assert len(values) == 6
    assert all(0 <= value < 1 for value in values)


def test_samplers_stay_in_range_at_max_uniform_value(spark):
    max_uniform = F.lit(1 - 2**-53)
    df = spark.range(1).select(
        draws.between(max_uniform, 0.25, 0.33),
        draws.choice(max_uniform, ["a", "b", "c"]),
        draws.weighted_choice(max_uniform, {"a": 0.1, "b": 0.2, "never": 0}),
        draws.uniform_date(max_uniform, date(2020, 1, 1), date(2025, 1, 1)),
    )
    rate, *others = df.first()
    assert rate < 0.33
    assert others == ["c", "b", date(2025, 1, 1)]


def test_weighted_choice_samples_in_proportion_to_weights(spark):
    choice_col = draws.weighted_choice(draws.uniform(1, "p", ["id"]), {"a": 9, "b": 1})
    counts = Counter(
        value for (value,) in spark.range(10_000).select(choice_col).collect()
    )
    assert counts["b"] == pytest.approx(1_000, abs=150)
