"""Numeric column expressions shared by several operators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    shiftright,
    sqrt,
    unix_seconds,
    zip_with,
)

# Compare scores at this many decimal places so that summation order can't affect tie-breaking.
COMPARISON_DECIMALS = 9

_SECONDS_PER_DAY = 86_400


def is_finite(value: Column) -> Column:
    """Return true for finite values, and false (never null) for null, NaN and infinities."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def round_score(score: Column) -> Column:
    """Round ``score`` to remove floating-point noise before ranking or bucketing."""
    return F.round(score, COMPARISON_DECIMALS)


def root_mean_square(error: Column) -> Column:
    """Aggregate non-null values into their root mean square, or null if there are none."""
    return sqrt(avg(error * error))


def total(count: Column) -> Column:
    """Sum counts across rows, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0)).cast("bigint")


def pair_count(n: Column) -> Column:
    """Return the number of unordered pairs among ``n`` items."""
    return shiftright(n * (n - 1), 1)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of doubles."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
