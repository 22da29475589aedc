"""Connections between incidents: shared addresses, repeats nearby, similar methods.

Pairs are only looked for where they can exist. Incidents close in space and time
meet in joins on grid cells and periods; incidents of a similar method meet on
their rarest pairs of method codes. Distances, dates and similarities are then
checked exactly inside the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import distinct_tokens, haversine_km, is_located
from beatline.functions.geo import axes_km
from beatline.plans import inputs
from beatline.plans.curation import MERGED_RECORDS_SQL, merged_records
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_date, duck_haversine, duck_located
from beatline.session import ensure_checkpoint_dir

# --- places known from other records of an address -------------------------------------


def with_recovered_places(incidents: DataFrame) -> DataFrame:
    """Incidents without a place, with the most frequent place of their address.

    An address is the location text, runs of spaces counting as one, within a
    reporting district. Ties go to the smaller latitude, then longitude;
    ``n_places`` says how many places the address is recorded with.
    """
    address = F.trim(F.regexp_replace("location", " +", " "))
    rows = incidents.select("dr_no", "location", "lat", "lon", "rpt_dist_no", address.alias("_address"))
    key = ["_address", "rpt_dist_no"]
    counted = rows.where(is_located()).groupBy(*key, "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("_n"), "lat", "lon")).alias("_best")
    places = counted.groupBy(*key).agg(best, F.count(F.lit(1)).alias("n_places"))
    return (
        rows.where(~is_located())
        .drop("lat", "lon")
        .join(places, key, "left")
        .select("dr_no", "location", "_best.lat", "_best.lon", F.coalesce("n_places", F.lit(0)).alias("n_places"))
    )


def recover_missing_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Places for incidents without coordinates, from other records of the same address."""
    return with_recovered_places(inputs.incidents(spark, base))


RECOVER_MISSING_COORDINATES_SQL = f"""
WITH r AS (SELECT *, trim(regexp_replace(location, ' +', ' ', 'g'), ' ') AS address, {duck_located()} AS located
           FROM {INCIDENTS_ALL}),
p AS (SELECT address, rpt_dist_no, lat, lon, count(*) AS n FROM r WHERE located GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY address, rpt_dist_no ORDER BY n DESC, lat, lon) AS place,
             count(*) OVER (PARTITION BY address, rpt_dist_no) AS n_places FROM p)
SELECT r.dr_no, r.location, b.lat, b.lon, coalesce(b.n_places, 0) AS n_places
FROM r LEFT JOIN b ON b.address = r.address AND b.rpt_dist_no = r.rpt_dist_no AND b.place = 1 WHERE NOT r.located
"""


# --- repeats nearby ---------------------------------------------------------------------


def near_repeats(incidents: DataFrame, within_km: float = 0.2, within_days: int = 14) -> DataFrame:
    """Per crime code, incidents that follow one of their kind nearby, and their share.

    Rows of one crime, place and day count as one event of that many rows. An
    event lies in one grid cell and period; earlier events are offered to the few
    cells and periods they reach, and the join stops at the first that fits.
    Events are written once, so that a busy place enters the join collapsed.
    """
    ensure_checkpoint_dir(incidents.sparkSession)
    side, period = 4 * within_km, 2 * within_days
    day = F.unix_date("date_occ")
    events = (
        incidents.where(is_located() & F.col("date_occ").isNotNull())
        .groupBy("crm_cd", "lat", "lon", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    # One hash stands for crime, cell and period; the join checks what it stands for.
    meeting = F.xxhash64("crm_cd", "x", "y", "z", "t").alias("meeting")
    cells = {name: F.floor(x / side) for name, x in zip("xyz", axes_km())}
    later = events.withColumns(cells | {"t": F.floor(F.col("day") / period)}).select(*events.columns, meeting)

    earlier = events
    reach = within_km * 1.001
    for name, x in zip("xyz", axes_km()):
        earlier = earlier.withColumn(name, F.explode(F.sequence(F.floor((x - reach) / side), F.floor((x + reach) / side))))
    periods = F.sequence(F.floor((F.col("day") + 1) / period), F.floor((F.col("day") + within_days) / period))
    earlier = earlier.withColumn("t", F.explode(periods)).select("crm_cd", "lat", "lon", "day", meeting)

    # Each event is offered several times, which size estimates don't see: never broadcast that side.
    a, b = later.alias("a"), earlier.hint("merge").alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("meeting", "crm_cd")]
    close = haversine_km("a.lat", "a.lon", "b.lat", "b.lon") <= within_km
    recent = (F.col("a.day") - F.col("b.day")).between(1, within_days)
    repeats = a.join(b, [*same, recent, close], "left_semi")
    counts = events.select("crm_cd", "n", F.lit(0).cast("long").alias("r")).unionAll(
        repeats.select("crm_cd", F.lit(0).cast("long"), "n")
    )
    return counts.groupBy("crm_cd").agg(
        F.sum("n").alias("incident_count"),
        F.sum("r").alias("near_repeat_count"),
        (F.sum("r") / F.sum("n")).alias("near_repeat_share"),
    )


def near_repeats_by_crime(spark: SparkSession, base: str) -> DataFrame:
    """How often an incident follows another of its kind within 200 m and two weeks."""
    return near_repeats(inputs.incidents(spark, base))


NEAR_REPEATS_BY_CRIME_SQL = f"""
WITH e AS (SELECT crm_cd, lat, lon, {duck_date('date_occ')} AS day, count(*) AS n FROM {INCIDENTS_ALL}
           WHERE {duck_located()} AND {duck_date('date_occ')} IS NOT NULL GROUP BY ALL),
f AS (SELECT *, EXISTS (SELECT 1 FROM e b WHERE b.crm_cd = a.crm_cd AND a.day - b.day BETWEEN 1 AND 14
                        AND {duck_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.2) AS near FROM e a)
SELECT crm_cd, CAST(sum(n) AS BIGINT) AS incident_count,
       CAST(coalesce(sum(n) FILTER (near), 0) AS BIGINT) AS near_repeat_count,
       coalesce(sum(n) FILTER (near), 0) / sum(n) AS near_repeat_share FROM f GROUP BY 1
"""


# --- similar methods --------------------------------------------------------------------

# Up to so many different method codes are sent to every task (a few MB); more are joined by a shuffle.
FEW_CODES = 50_000


def similar_methods(
    records: DataFrame, within_days: int = 30, least_shared: int = 3, least_similarity: float = 0.5
) -> DataFrame:
    """Pairs of records of one crime code, close in time, with similar method codes.

    Similarity is shared codes over all codes of the pair. With codes sorted from
    rare to common, the first two that similar records share are among the first few
    of both: that many that fewer than the needed codes follow. Records meet on two
    such codes, and a pair counts where its first shared ones are: where no other
    shared code comes before the second of them.
    """
    ensure_checkpoint_dir(records.sparkSession)
    codes = records.where("date_occ IS NOT NULL AND crm_cd IS NOT NULL").select(
        "dr_no", "crm_cd", F.unix_date("date_occ").alias("day"), distinct_tokens("mocodes").alias("codes")
    )
    codes = codes.where(F.size("codes") >= least_shared).checkpoint()
    each = codes.select("dr_no", "crm_cd", "day", F.explode("codes").alias("code"))
    frequency = each.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    # Numbers that grow along the sorted codes stand for them.
    numbers = frequency.orderBy("n", "code").select("code", F.monotonically_increasing_id().alias("number")).checkpoint()
    if numbers.count() <= FEW_CODES:
        numbers = F.broadcast(numbers)
    ranked = F.array_sort(F.collect_list("number")).alias("codes")
    ordered = each.join(numbers, "code").groupBy("dr_no", "crm_cd", "day").agg(ranked).checkpoint()
    width = min(2, least_shared)
    key = ["x", "y"][:width]
    needed = F.greatest(F.lit(least_shared), F.ceil(F.size("codes") * least_similarity)).cast("int")
    ordered = ordered.withColumn("first", F.slice("codes", 1, F.size("codes") - needed + width))
    keyed = ordered.select("*", F.posexplode("first").alias("at", "x"))
    if width == 2:
        keyed = keyed.withColumn("y", F.explode(F.slice("first", F.col("at") + 2, F.size("first"))))
    keyed = keyed.select("dr_no", "crm_cd", "day", *key, F.array_except("codes", F.array(*key)).alias("others"))

    period = 2 * within_days
    reach = F.sequence(F.floor(F.col("day") / period), F.floor((F.col("day") + within_days) / period))
    a, b = keyed.withColumn("t", F.explode(reach)).alias("a"), keyed.hint("merge").alias("b")
    of_a = [F.col(f"a.{c}") for c in (*key, "crm_cd", "t")]
    of_b = [*(F.col(f"b.{c}") for c in (*key, "crm_cd")), F.floor(F.col("b.day") / period)]
    # Rows sort faster by one hash than by all columns. It is computed on both sides of the shuffle, not sent.
    same = [F.xxhash64(*of_a) == F.xxhash64(*of_b), *(x == y for x, y in zip(of_a, of_b))]
    gap = F.col("b.day") - F.col("a.day")
    once = (gap > 0) | ((gap == 0) & (F.col("a.dr_no") < F.col("b.dr_no")))
    both = F.array_intersect("a.others", "b.others")
    shared = F.size(both) + width
    met_first = F.coalesce(F.get(both, F.lit(0)) > F.col(f"a.{key[-1]}"), F.lit(True))
    pairs = a.join(b, [*same, gap.between(0, within_days), once, shared >= least_shared, met_first]).select(
        F.least("a.dr_no", "b.dr_no").alias("dr_no_a"),
        F.greatest("a.dr_no", "b.dr_no").alias("dr_no_b"),
        "a.crm_cd",
        shared.alias("shared_codes"),
        (shared / (F.size("a.others") + F.size("b.others") + 2 * width - shared)).alias("similarity"),
    )
    return pairs.where(F.col("similarity") >= least_similarity)


def linked_incidents_by_method(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of current records that may belong to one crime series."""
    return similar_methods(merged_records(spark, base, ["dr_no", "crm_cd", "date_occ", "mocodes"]))


LINKED_INCIDENTS_BY_METHOD_SQL = f"""
WITH {MERGED_RECORDS_SQL},
r AS (SELECT dr_no, crm_cd, {duck_date('date_occ')} AS day,
             list_distinct(list_filter(string_split(coalesce(mocodes, ''), ' '), lambda x: x <> '')) AS codes FROM one),
p AS (SELECT a.dr_no AS dr_no_a, b.dr_no AS dr_no_b, a.crm_cd, CAST(len(list_intersect(a.codes, b.codes)) AS INT) AS shared_codes,
             len(a.codes) + len(b.codes) AS total
      FROM r a JOIN r b ON a.crm_cd = b.crm_cd AND a.dr_no < b.dr_no AND abs(a.day - b.day) <= 30)
SELECT dr_no_a, dr_no_b, crm_cd, shared_codes, shared_codes / (total - shared_codes) AS similarity
FROM p WHERE shared_codes >= 3 AND 2 * shared_codes >= total - shared_codes
"""
