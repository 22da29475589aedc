"""Column expressions: every function takes and returns a ``Column``.

All of them are built from Spark's own expressions so that they stay inside
whole-stage code generation; none is a Python UDF.
"""

from beatline.functions.clock import (
    PARTS_OF_DAY,
    clock_value,
    hhmm_minutes,
    is_valid_hhmm,
    part_of_day,
)
from beatline.functions.dates import REPORT_DATE_FORMAT, parse_report_date
from beatline.functions.descent import DESCENT_LABELS, decode_descent
from beatline.functions.geo import (
    EARTH_RADIUS_KM,
    cosine_law_km,
    haversine_km,
    is_located,
)
from beatline.functions.text import clean_currency, clean_zip, distinct_tokens, is_firearm

__all__ = [
    "DESCENT_LABELS",
    "EARTH_RADIUS_KM",
    "PARTS_OF_DAY",
    "REPORT_DATE_FORMAT",
    "clean_currency",
    "clean_zip",
    "clock_value",
    "cosine_law_km",
    "decode_descent",
    "distinct_tokens",
    "haversine_km",
    "hhmm_minutes",
    "is_firearm",
    "is_located",
    "is_valid_hhmm",
    "parse_report_date",
    "part_of_day",
]
