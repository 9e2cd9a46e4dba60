"""Numeric expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether the value is neither NaN nor infinite; null for null input."""
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and greater than zero; false for null input."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def format_percent(percent: Column) -> Column:
    """Format a percentage with one decimal place and a percent sign; null for null input."""
    return F.when(percent.isNotNull(), F.format_string("%.1f%%", F.bround(percent, 1)))
