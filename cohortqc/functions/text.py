"""Column expressions for text fields: missing tokens, numbers, key lookups and paths.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen and work with ANSI mode on (no expression here can raise on bad data).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortqc.config import FILTERED_SUFFIX, MISSING_TOKENS

# A finite decimal literal: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent, surrounded by optional white space.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
_ASCII_DIGITS = r"^[0-9]+\z"
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return (no regex: a suffix test and a cut)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def null_if_missing(value: Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the value is null or exactly one of the missing-value tokens."""
    return F.when(~value.isin(*tokens), value)


def is_ascii_digits(value: Column) -> Column:
    """True when the value is one or more ASCII digits and nothing else; null stays false."""
    return F.coalesce(value.rlike(_ASCII_DIGITS), F.lit(False))


def digits_as_double(value: Column) -> Column:
    """Value of an all-digits string as a double (any width), else null."""
    return F.when(is_ascii_digits(value), value.try_cast("double"))


def digits_as_bigint(value: Column) -> Column:
    """Value of an all-digits string when it fits a bigint, else null."""
    return F.when(is_ascii_digits(value), value.try_cast("bigint"))


def integer_or_null(value: Column) -> Column:
    """An optionally signed integer literal as bigint; null when absent, malformed or too wide."""
    return F.when(value.rlike(_SIGNED_INTEGER), value.try_cast("bigint"))


def decimal_or_null(value: Column) -> Column:
    """A finite decimal number (sign, fraction, exponent, surrounding space allowed) as double.

    Anything else -- words, hexadecimal, infinities, NaN, an overflowing
    exponent -- gives null.
    """
    literal = F.regexp_extract(value, _DECIMAL, 1)
    number = F.when(value.rlike(_DECIMAL), literal.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def last_value_for_key(keys: Column, values: Column, key: str) -> Column:
    """Value paired with ``key`` when keys and values are zipped by position.

    Pairs stop at the shorter list; when the key repeats, the last pair wins;
    an absent key gives null. Built from array_position on the reversed key list
    so it stays a codegen'd expression.
    """
    return value_for_key(keys_from_end(keys, values), values, key)


def keys_from_end(keys: Column, values: Column) -> Column:
    """The keys that have a value, last first; :func:`value_for_key` finds the values of several keys in them."""
    return F.reverse(F.slice(keys, F.lit(1), F.least(F.size(keys), F.size(values))))


def value_for_key(from_end: Column, values: Column, key: str) -> Column:
    place = F.array_position(from_end, F.lit(key))
    return F.when(place > 0, F.try_element_at(values, (F.size(from_end) - place + 1).cast("int")))


def base_name(path: Column) -> Column:
    """Part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def parent_name(path: Column) -> Column:
    """Name of the folder directly holding the path."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def strip_gz(name: Column) -> Column:
    """File name without its final '.gz'."""
    return F.regexp_replace(name, r"\.gz\z", "")


def filtered_name(name: Column) -> Column:
    """Name of the filtered output of a variant file: final '.gz' replaced by the filter suffix."""
    return F.concat(strip_gz(name), F.lit(FILTERED_SUFFIX))
