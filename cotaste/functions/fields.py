"""Strict parsing of text fields. Each parser returns null for a malformed or missing field."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    lit,
    split,
    transform,
    translate,
    trim,
    when,
)

from cotaste.functions.numeric import is_finite

# Spark's built-in casts are more permissive: they accept "4.0f", "NaN" and hexadecimal floats.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

NO_GENRE = "(none)"


def _matches(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A[ \t]*+{pattern}[ \t]*+\z")


def parse_id(field: Column) -> Column:
    """Parse an optionally signed 64-bit ASCII integer, allowing surrounding spaces or tabs."""
    return when(_matches(field, _INTEGER_PATTERN), field.try_cast("bigint"))


def parse_rating(field: Column) -> Column:
    """Parse a finite ASCII decimal number with an optional sign, decimal point and exponent."""
    value = field.try_cast("double")
    return when(_matches(field, _DECIMAL_PATTERN) & is_finite(value), value)


def parse_genres(genres: Column) -> Column:
    """Split a ``|``-delimited list into distinct, trimmed names with ASCII letters lowercased.

    A null or empty list yields ``[NO_GENRE]``.
    """
    lowercased = translate(genres, string.ascii_uppercase, string.ascii_lowercase)
    trimmed = transform(split(lowercased, r"\|"), lambda name: trim(name))
    names = array_distinct(array_remove(trimmed, ""))
    return when(array_size(names) > 0, names).otherwise(array(lit(NO_GENRE)))
