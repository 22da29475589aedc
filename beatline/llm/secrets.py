"""Credentials in text: known shapes, and literals assigned to sensitive names.

Three shapes are always reported: an assignment to a word such as ``password``
or ``token`` (``assign``), a cloud access key (``access``) and a run of
lower-case hex digits (``hex``). On top, each text is read as source or
configuration syntax: assignments become (name, literal) pairs, a name assigned
to another name passes its literal on, and a literal is reported (``named``)
when the name it reaches is sensitive and the literal looks random enough.

Positions count code points; ends are exclusive. A null text has no spans. Time
grows with a text's length, also where it is one unbroken run.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "named")
SPANS_TYPE = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType())
)
MASK = "[SECRET]"

_SENSITIVE_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A declared type, such as str, string | null, Optional[str] or &'static str.
_ONE_TYPE = r"[A-Za-z_][\w.]*(?:[\[<][\w.,|<>\[\] \t]*[\]>])?(?:\[\])?"
_TYPE = rf"(?>&?(?:'[a-z]+ )?{_ONE_TYPE}(?:[ \t]*\|[ \t]*{_ONE_TYPE})*\??)"
# A name begins with the first letter of an unbroken run of its characters and ends with
# the run, so each run is tried once, however long it is.
# name = "literal", name: 'literal', name := bare, "name" => other_name, name: type = "literal"
_PAIR = re.compile(
    r"""(?<![A-Za-z0-9_.\-])[0-9.\-]*+(?P<name>[A-Za-z_][A-Za-z0-9_.\-]*+)["'\]]*+"""
    rf"""(?:[?!]?[ \t]*:[ \t]*{_TYPE}(?=[ \t]*=[ \t]*["']|[ \t]+=[ \t]))?"""
    r"""[ \t]*(?::=|=>|=(?!=)|:(?!//))[ \t]*"""
    r"""(?:"(?P<double>[^"\n]*)"|'(?P<single>[^'\n]*)'|(?P<bare>[^\s"',;(){}\[\]]+))"""
)
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_.\-]*\Z")
# How strongly a word inside a name says that the value is a credential.
_NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "privatekey": 1.0, "auth": 0.6, "key": 0.6, "pass": 0.7,
}
_PLACEHOLDER = re.compile(r"(?i)change|example|placeholder|your|dummy|redacted|xxxx|\*\*\*|\$\{|<|none|null|true|false")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    """0 to 1: how sensitive the parts of an assigned name are."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((_NAME_WEIGHTS.get(p, 0.0) for p in parts + joined), default=0.0)


def literal_score(value: str) -> float:
    """0 to 1: how random a literal looks (length times bits per character)."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.search(value):
        return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    classes = sum(any(map(f, value)) for f in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum()))
    return min(1.0, n * bits / 48) * min(1.0, (1 + classes) / 3)


def named_literals(text: str, least: float = 0.5) -> Iterator[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, through other names too."""
    known: dict[str, tuple[int, int]] = {}
    for m in _PAIR.finditer(text):
        kind = m.lastgroup
        span = m.span(kind)
        value = m[kind]
        if kind == "bare" and _IDENTIFIER.match(value) and value in known:
            span = known[value]
            value = text[slice(*span)]
        known[m["name"]] = span
        sensitive = name_score(m["name"])
        if sensitive and sensitive * literal_score(value) >= least:
            yield span


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), by start, then kind."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(word in lower for word in _SENSITIVE_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = sorted((start, end) for _, start, end in found)
        reach = list(accumulate((end for _, end in known), max, initial=0))
        for start, end in sorted(set(named_literals(text))):
            if reach[bisect_left(known, (end,))] <= start:  # no known span overlaps
                found.append(("named", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_secrets(text: str | None, spans: list[tuple[str, int, int]] | None = None) -> str | None:
    """The text with every secret replaced by ``[SECRET]``; overlaps merge."""
    spans = secret_spans(text) if spans is None else spans
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@F.arrow_udf(SPANS_TYPE)
def find_secrets(texts: pa.Array) -> pa.Array:
    """Column of :func:`secret_spans` for a text column; never null."""
    spans = ([dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in texts)
    return pa.array(spans, type=_ARROW_SPANS)


@F.arrow_udf(T.StringType())
def redact_secrets(texts: pa.Array) -> pa.Array:
    """Column of :func:`mask_secrets` for a text column; null stays null."""
    return pa.array((mask_secrets(t.as_py()) for t in texts), type=pa.string())


def _joined(spans) -> F.Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secrets_by_document(documents: DataFrame) -> DataFrame:
    """Per document, the number of secrets of each known shape and all spans.

    ``base_sha256`` digests the spans of the three known shapes; ``spans`` also
    holds those of kind ``named``. Texts without secrets have empty spans.
    """
    found = documents.select("doc_id", find_secrets("text").alias("_found"))
    known = F.filter("_found", lambda s: s["kind"] != "named")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("_found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("_found")).alias("spans"),
        count("named").alias("n_named"),
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in the whole text of every row of ``documents``."""
    return secrets_by_document(read_table(spark, base, "documents"))
