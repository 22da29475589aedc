"""Cleaning of money text, ZIP text, weapon codes and method-code lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_currency(c: Column | str) -> Column:
    """Delete every non-digit (sign and decimal point too) and read an int.

    ``$52,806`` -> 52806, ``$1,234.50`` -> 123450, ``-$5`` -> 5; no digits or a
    value beyond the 32-bit range gives NULL.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def clean_zip(c: Column | str) -> Column:
    """Keep text up to the end of the first run of ASCII digits.

    ``90012-1234`` -> ``90012``, ``CA 90012-1`` -> ``CA 90012``; text without
    digits (``none``) and NULL stay as they are.
    """
    return F.regexp_replace(_col(c), r"(?s)([0-9]+).*", "$1")


def is_firearm(c: Column | str, prefix: str = "1") -> Column:
    """Weapon codes of firearms start with ``prefix``, compared as text.

    Never NULL, and pushed to Parquet scans as ``IsNotNull`` and
    ``StringStartsWith``.
    """
    c = _col(c)
    return c.isNotNull() & c.startswith(prefix)


def distinct_tokens(c: Column | str) -> Column:
    """Space-separated tokens of a row, empty ones dropped, each once.

    NULL gives an empty array.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), " +")
    return F.array_distinct(F.filter(parts, lambda t: t != ""))
