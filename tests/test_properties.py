"""Properties of the column expressions, checked against plain-Python
statements of the same rules over generated text (one Spark job per batch)."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from beatline.functions import (
    clean_currency,
    clean_zip,
    clock_value,
    distinct_tokens,
    is_valid_hhmm,
    parse_report_date,
    part_of_day,
)

_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 $,.-;:/AMPamCx\n", max_size=14),
    st.from_regex(r"\A[0-9]{1,5}\Z"),
    st.from_regex(r"\A(0[0-9]|1[0-3])/[0-3][0-9]/20[0-2][0-9] (0[0-9]|1[0-3]):[0-6][0-9]:00 (AM|PM)\Z"),
)


def expected_zip(s):
    if s is None:
        return None
    m = re.search(r"[0-9]+", s)
    return s if m is None else s[: m.end()]


def expected_income(s):
    if s is None:
        return None
    digits = "".join(ch for ch in s if ch in "0123456789")
    if not digits or int(digits) > 2**31 - 1:
        return None
    return int(digits)


def expected_clock(s):
    if s is None or not re.fullmatch(r"[0-9]+", s):
        return None
    return int(s)


def expected_part(s):
    v = expected_clock(s)
    if v is None:
        return "Night"
    for label, lo, hi in (("Morning", 500, 1159), ("Afternoon", 1200, 1659), ("Evening", 1700, 2059)):
        if lo <= v <= hi:
            return label
    return "Night"


def expected_hhmm(s):
    return s is not None and re.fullmatch(r"[0-9]{1,4}", s) is not None and int(s) // 100 <= 23 and int(s) % 100 <= 59


def expected_date(s):
    if s is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM|am|pm)", s):
        return None
    try:
        return datetime.datetime.strptime(s[:10], "%m/%d/%Y").date()
    except ValueError:
        return None


def expected_tokens(s):
    return sorted(set(t for t in (s or "").split(" ") if t))


@settings(max_examples=5, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=200))
def test_cleaning_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        clean_zip("s").alias("zip"),
        clean_currency("s").alias("income"),
        clock_value("s").alias("clock"),
        part_of_day("s").alias("part"),
        is_valid_hhmm("s").alias("hhmm"),
        parse_report_date("s").alias("date"),
        distinct_tokens("s").alias("tokens"),
    ).collect()
    for v, r in zip(values, rows):
        assert r.zip == expected_zip(v), v
        assert r.income == expected_income(v), v
        assert (None if r.clock is None else int(r.clock)) == expected_clock(v), v
        assert r.part == expected_part(v), v
        assert r.hhmm == expected_hhmm(v), v
        assert r.date == expected_date(v), v
        assert sorted(r.tokens) == expected_tokens(v), v
