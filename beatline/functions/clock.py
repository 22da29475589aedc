"""Occurrence time (``time_occ``): HHMM text such as ``0930`` or ``930``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day and their inclusive HHMM bounds; anything else is Night.
PARTS_OF_DAY = [
    ("Morning", 500, 1159),
    ("Afternoon", 1200, 1659),
    ("Evening", 1700, 2059),
]
DEFAULT_PART_OF_DAY = "Night"

_DIGITS = r"\A[0-9]+\z"
_HHMM = r"\A[0-9]{1,4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_value(c: Column | str) -> Column:
    """The time text read as a whole number of ASCII digits, else NULL.

    Leading zeros are allowed; signs, blanks, colons and letters are not.
    """
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("decimal(38,0)"))


def part_of_day(c: Column | str) -> Column:
    """Morning / Afternoon / Evening by inclusive HHMM ranges, otherwise Night.

    Unreadable or missing times fall in the default bucket.
    """
    v = clock_value(c)
    expr = None
    for label, lo, hi in PARTS_OF_DAY:
        cond = v.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_PART_OF_DAY))


def is_valid_hhmm(c: Column | str) -> Column:
    """True for 1 to 4 ASCII digits with hours <= 23 and minutes <= 59."""
    c = _col(c)
    v = F.when(c.rlike(_HHMM), c.try_cast("int"))
    return F.coalesce((F.floor(v / 100) <= 23) & (v % 100 <= 59), F.lit(False))


def hhmm_minutes(c: Column | str) -> Column:
    """Minutes after midnight of a valid HHMM time, NULL otherwise."""
    c = _col(c)
    v = c.try_cast("int")
    return F.when(is_valid_hhmm(c), F.floor(v / 100) * 60 + v % 100)
