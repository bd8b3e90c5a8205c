"""Null-safe column expressions over the catalogue's nested fields.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation and is evaluated on the executors.  They avoid
the ANSI-mode traps of positional access: ``get`` returns null outside an
array instead of raising, ``try_element_at`` does the same for map keys,
and ``try_cast`` turns a malformed value into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_nested(c: ColumnOrName) -> Column:
    """First element of the first inner array of an ``array<array<T>>``.

    Null when the outer array, its first element or that element's first
    entry is null or missing.  Later inner arrays are never consulted.
    """
    return F.get(F.get(_col(c), 0), 0)


def empty_to_null(c: ColumnOrName) -> Column:
    """Turn the empty string into null; no trimming, other values unchanged."""
    return F.nullif(_col(c), F.lit(""))


def first_map_key(c: ColumnOrName) -> Column:
    """Key of the first stored entry of a map (delivered order, not sorted)."""
    return F.get(F.map_keys(_col(c)), 0)


def first_map_value(c: ColumnOrName) -> Column:
    """Value of the first stored entry of a map."""
    return F.get(F.map_values(_col(c)), 0)


def map_lookup(c: ColumnOrName, key: str) -> Column:
    """Value stored under ``key``; null for a null map or an absent key."""
    return F.try_element_at(_col(c), F.lit(key))


def size_or_null(c: ColumnOrName) -> Column:
    """Number of elements of an array, null when the array is null or empty."""
    return F.nullif(F.array_size(_col(c)), F.lit(0))


def cast_float(c: ColumnOrName) -> Column:
    """Narrow to a 32-bit float; values that do not parse become null."""
    return _col(c).try_cast("float")


def tokenize(c: ColumnOrName) -> Column:
    """Lower-case and split at every single space character.

    Consecutive, leading and trailing spaces give empty tokens; tabs and
    punctuation stay inside tokens, so joining the tokens with one space
    restores the lower-cased text.
    """
    return F.split(F.lower(_col(c)), " ", -1)


def impute_constant(c: ColumnOrName, fill: str = "unknown") -> Column:
    """Replace null or the empty string by ``fill``; whitespace-only stays."""
    return F.coalesce(empty_to_null(c), F.lit(fill))


def date_of_epoch(seconds: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the
    session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def month_of_epoch(seconds: ColumnOrName) -> Column:
    """``YYYY-MM`` of an epoch-seconds value in UTC."""
    return F.date_format(date_of_epoch(seconds), "yyyy-MM")
