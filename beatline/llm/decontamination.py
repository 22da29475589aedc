"""Benchmark questions in training text, also with their parameters changed.

Texts are made canonical: numbers, units after numbers and names become typed
slots, the rest lower-case words. Windows of eight canonical words, template
windows, are joined by hash with those of the benchmark; items of fewer words are
looked up by windows of their own length. For every document
that shares enough windows with an item, the slots are then compared: copying a
question with new parameters replaces equal values by equal values, so
windows that hold a value mapped to several don't count.

Everything runs on Spark SQL functions. The benchmark's windows are broadcast
when they are few enough. Otherwise a bit table of fixed size goes ahead of the
join, and only the corpus's windows that it lets through are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.session import ensure_checkpoint_dir
from beatline.sources.tables import read_table

WINDOW = 8
LEAST_SHARE = 0.5
# So many words in one piece are a leak, however long the item.
LONG_PART = 50
_BROADCAST_ROWS = 200_000
_BIT_ROWS = 1 << 21

# Units that may follow a number.
UNITS = (
    "mm|cm|m|km|inch|inches|foot|feet|yard|yards|mile|miles|g|kg|mg|ton|tons|pound|pounds|ounce|ounces|"
    "ml|l|litre|litres|liter|liters|gallon|gallons|second|seconds|minute|minutes|hour|hours|day|days|week|weeks|"
    "month|months|year|years|dollar|dollars|euro|euros|cent|cents|percent|degrees|kmh|mph|watt|watts|volt|volts"
)


def canonical_words(text) -> F.Column:
    """Array of words; slots read ``1#`` (number), ``2#`` (unit) or ``3#`` (name) and their value.

    A capitalised word counts as a name unless it may open a sentence. Runs of
    white space count as one space, so line breaks change nothing. Null and empty
    texts have no words. No pattern repeats a group, so runs of any length pass.
    """
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\s\p{Z}#]+", " ")
    named = F.regexp_replace(spaced, r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)(?![\p{L}])", "3#$1")
    lower = F.regexp_replace(F.lower(named), "[.,](?![0-9])", " ")

    def with_slots(lower) -> F.Column:
        has_number = lower.rlike("[0-9] |[0-9]{2}|[0-9]$|[0-9][^#]")
        numbered = F.regexp_replace(lower, r"(?<![\p{L}\p{N}])([0-9][0-9.,]*)(?![#0-9\p{L}])", " 1#$1 ")
        measured = F.regexp_replace(numbered, rf"(1#[0-9.,]+ +)({UNITS})(?!\p{{L}})", "$12#$2")
        return F.when(has_number, measured).otherwise(lower)

    return F.array_remove(F.split(with_value(lower, with_slots), r"[^\p{L}\p{N}#.,]+"), "")


def with_value(value, use) -> F.Column:
    """``use(value)`` with ``value`` computed once per row, even inside lambdas."""
    return F.transform(F.array(value), use)[0]


def template_windows(words) -> F.Column:
    """Hashes of all windows of canonical words, slots without their values.

    A text shorter than a window has one, of all its words.
    """

    def windows(coded) -> F.Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(coded) - (WINDOW - 1), F.lit(1)))
        return F.when(F.size(coded) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(coded, i, WINDOW))))

    return with_value(F.transform(words, lambda w: F.xxhash64(F.substring_index(w, "#", 1))), windows)


def plain_words(words) -> F.Column:
    """Canonical words with their values in place of slots."""
    return F.transform(words, lambda w: F.substring_index(w, "#", -1))


def item_words(text) -> F.Column:
    """Canonical words of an item; plain ones if it is short and mostly slots, which any values would fit."""

    def chosen(words) -> F.Column:
        slots = F.size(F.filter(words, lambda w: F.contains(w, F.lit("#"))))
        return F.when((F.size(words) < WINDOW) & (2 * slots > F.size(words)), plain_words(words)).otherwise(words)

    return with_value(canonical_words(text), chosen)


def unnamed_words(words) -> F.Column:
    """Canonical words with names as plain words; numbers and units stay slots."""
    return F.transform(words, lambda w: F.when(F.startswith(w, F.lit("3#")), F.substring(w, 3, 1 << 30)).otherwise(w))


def document_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc_id, doc_at, hash) of all windows of every length in ``lengths`` and of ``WINDOW`` words.

    Windows over a name come a second time with the name as a plain word: in titles
    and copies in other capitals any word may look like a name. Short windows come
    with plain numbers too.
    """

    def coded(words) -> F.Column:
        return F.transform(words, lambda w: F.xxhash64(F.substring_index(w, "#", 1)))

    def hashes(codes, length: int, starts=None) -> F.Column:
        every = F.when(F.size(codes) >= length, F.sequence(F.lit(1), F.size(codes) - (length - 1)))
        starts = F.coalesce(every if starts is None else starts, F.array().cast("array<int>"))
        return F.transform(
            starts, lambda i: F.struct((i - 1).alias("doc_at"), F.xxhash64(F.slice(codes, i, length)).alias("hash"))
        )

    words = texts.select("doc_id", F.explode(F.array(canonical_words("text"))).alias("words"))
    names = F.filter(F.transform("words", lambda w, i: F.when(F.startswith(w, F.lit("3#")), i + 1)), lambda i: i.isNotNull())
    rows = words.select("doc_id", "words", coded("words").alias("codes"), names.alias("names"))
    last = F.size("codes") - (WINDOW - 1)
    over_names = F.array_distinct(F.flatten(F.transform(
        F.filter("names", lambda p: F.greatest(p - (WINDOW - 1), F.lit(1)) <= F.least(p, last)),
        lambda p: F.sequence(F.greatest(p - (WINDOW - 1), F.lit(1)), F.least(p, last)),
    )))

    def windows(form, length: int) -> F.Column:
        return with_value(coded(form), lambda codes: hashes(codes, length))

    found = [
        with_value(F.col("codes"), lambda c: hashes(c, WINDOW)),
        F.when(F.size("names") > 0, with_value(coded(unnamed_words("words")), lambda c: hashes(c, WINDOW, over_names))),
    ]
    for form in ("words", unnamed_words("words"), plain_words("words")) if lengths else ():
        found += [windows(form, length) for length in lengths]
    every = F.flatten(F.array_compact(F.array(*found)))
    return rows.select("doc_id", F.inline(every)).select("doc_id", F.col("doc_at"), F.col("hash"))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it has few rows; else let the join shuffle."""
    return F.broadcast(df) if df.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS else df


def join_windows(spread: DataFrame, windows: DataFrame) -> DataFrame:
    """``spread`` joined with ``windows`` on ``hash``, without shuffling windows of no use.

    Many benchmark windows are first broadcast as a bit table of at most ``_BIT_ROWS``
    rows of 64 bits; only windows whose bit is set go on to the join.
    """
    if windows.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS:
        return spread.join(F.broadcast(windows), "hash")
    row = F.pmod(F.shiftrightunsigned("hash", 6), F.lit(_BIT_ROWS)).alias("_row")
    bit = F.expr("shiftleft(1L, cast(hash & 63 AS INT))")
    table = windows.select(row, bit.alias("_bit")).groupBy("_row").agg(F.bit_or("_bit").alias("_bits"))
    likely = spread.withColumn("_row", row).join(F.broadcast(table), "_row").where(F.col("_bits").bitwiseAND(bit) != 0)
    return likely.drop("_row", "_bits").join(windows, "hash")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, form, n_words, hash, item_at, place, slots, n_windows) of every telling window.

    Repeated rows count once. An item has one form as written and one in lower case, in which names are
    plain words, as they are in copies all in lower or upper case. Windows in
    which slots outnumber words say little and are left out, unless a form has
    no others. ``place`` numbers those kept; ``slots`` holds offsets and values.
    """
    texts = benchmark.where("item_id is not null").select("item_id", F.explode(F.array("text", F.lower("text"))).alias("text"))
    items = texts.select("item_id", item_words("text").alias("words")).distinct().withColumn("form", F.xxhash64("words"))
    windows = items.select("item_id", "form", "words", F.posexplode(template_windows("words")).alias("item_at", "hash"))
    inside = F.transform(F.slice("words", F.col("item_at") + 1, WINDOW), lambda w, i: F.struct(i.alias("i"), w.alias("v")))
    slotted = windows.withColumn("slots", F.filter(inside, lambda s: F.contains(s["v"], F.lit("#"))))
    telling = slotted.withColumn("n_words", F.size("words")).drop("words").withColumn("telling", F.size("slots") <= WINDOW // 2)
    counts = telling.groupBy("item_id", "form").agg(
        F.count_if("telling").alias("_telling"), F.countDistinct("item_at").alias("_all")
    )
    return telling.join(counts, ["item_id", "form"]).where("telling or _telling = 0").select(
        "item_id", "form", "n_words", "hash", "item_at", "slots",
        F.row_number().over(Window.partitionBy("item_id", "form").orderBy("item_at")).alias("place"),
        F.when(F.col("_telling") > 0, F.col("_telling")).otherwise(F.col("_all")).alias("n_windows"),
    )


def consistent_slots(matches: DataFrame, documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Matches without the windows that hold a value mapped to several in their run.

    A run is the matches of one document and item at one distance, so a document
    may hold a question several times with other parameters each time.
    """
    slotted = matches.join(_small(windows.where(F.size("slots") > 0)), ["item_id", "form", "hash", "item_at"])
    key = ["doc_id", "item_id", "form", "run"]
    ids = slotted.select("doc_id").distinct()
    words = documents.join(_small(ids), "doc_id").select("doc_id", canonical_words("text").alias("words"))
    values = slotted.select(*key, "doc_at", "item_at", F.explode("slots").alias("slot")).join(words, "doc_id")
    pairs = values.select(
        *key, "item_at", F.col("slot.v").alias("asked"), F.get("words", F.col("doc_at") + F.col("slot.i")).alias("found")
    )
    mapped = pairs.groupBy(*key, "asked").agg(
        F.min("found").alias("_least"), F.max("found").alias("_most"), F.collect_set("item_at").alias("_held")
    )
    mixed = mapped.where("_least < _most").select(*key, F.explode("_held").alias("item_at")).distinct()
    return matches.join(mixed, [*key, "item_at"], "left_anti")


def has_long_part(places) -> F.Column:
    """Whether sorted places of windows hold a gapless row that spans ``LONG_PART`` words."""
    reach = LONG_PART - WINDOW
    starts = F.sequence(F.lit(0), F.size(places) - 1 - reach)
    row = F.exists(starts, lambda i: F.get(places, i + reach) - F.get(places, i) == reach)
    return F.when(F.size(places) > reach, row).otherwise(False)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``share`` is the part of the item's windows found, at least ``least_share``
    unless the document holds ``LONG_PART`` words of the item in one piece;
    ``n_windows`` is their number. Null and empty texts hold nothing; repeated rows
    of a table count once. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    windows = benchmark_windows(benchmark).checkpoint()
    lengths = [r.n_words for r in windows.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]
    matches = (
        join_windows(document_windows(texts, lengths), windows.drop("slots", "n_words"))
        .withColumn("run", F.col("doc_at") - F.col("item_at"))
        .checkpoint()
    )
    if not windows.where(F.size("slots") > 0).isEmpty():
        matches = consistent_slots(matches, texts, windows)
    runs = matches.groupBy("doc_id", "item_id", "form", "run").agg(
        F.sort_array(F.collect_set("place")).alias("_places"), F.first("n_windows").alias("_of")
    )
    found = runs.groupBy("doc_id", "item_id", "form").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("_places")))).cast("long").alias("n_windows"),
        F.first("_of").alias("_of"), F.max(has_long_part("_places")).alias("_long"),
    )
    shares = found.withColumn("share", F.col("n_windows") / F.col("_of")).where((F.col("share") >= least_share) | F.col("_long"))
    best = shares.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "n_windows")).alias("_best"))
    return best.select("doc_id", "item_id", "_best.n_windows", "_best.share")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    return documents.join(benchmark_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items in the whole text of every row of ``documents``."""
    return benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
