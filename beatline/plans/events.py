"""Events that were recorded more than once, and methods that go together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import distinct_tokens, is_located
from beatline.operators.regions import connected_components
from beatline.plans.curation import MERGED_RECORDS_SQL, merged_records
from beatline.plans.history import event_minute
from beatline.plans.sql_parts import duck_event_minute, duck_located
from beatline.session import ensure_checkpoint_dir

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# --- one event under several record numbers ------------------------------------------------


def plain_address(c: str = "location") -> F.Column:
    """An address without outer spaces, with single inner ones and A-Z in upper case."""
    return F.translate(F.trim(F.regexp_replace(c, " +", " ")), _LOWER, _UPPER)


def linked_sightings(sightings: DataFrame, within: int, edits: int) -> DataFrame:
    """(src, dst) links that connect all sightings of an event.

    Sightings of one place or one address form chains: each is linked to the one
    before it, which connects whatever a longer look back would. Only differently
    written addresses are compared in pairs, and only within a crime, district,
    set of digits and quarter of an hour.
    """
    kind = ["crm_cd", "rpt_dist_no"]
    links = []
    for key, known in ((["lat", "lon"], is_located()), (["address"], F.col("address").isNotNull())):
        order = Window.partitionBy(*kind, *key).orderBy("minute", "id")
        before = F.lag(F.struct("id", "minute")).over(order)
        chained = sightings.where(known).withColumn("before", before)
        close = F.col("minute") - F.col("before.minute") <= within
        links.append(chained.where(close).select(F.col("before.id").alias("src"), F.col("id").alias("dst")))
    spelt = sightings.where("address IS NOT NULL").select(
        *kind, F.regexp_replace("address", "[^0-9]", "").alias("digits"), "minute", "address", "id"
    )
    slot = F.floor(F.col("minute") / within)
    a = spelt.withColumn("slot", slot).alias("a")
    b = spelt.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1))).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*kind, "digits", "slot")]
    close = F.abs(F.col("a.minute") - F.col("b.minute")) <= within
    similar = F.levenshtein("a.address", "b.address", edits) >= 0
    pairs = a.join(b, [*same, F.col("a.address") < F.col("b.address"), close, similar])
    links.append(pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")))
    return links[0].unionAll(links[1]).unionAll(links[2])


def repeated_events(records: DataFrame, within: int = 15, edits: int = 2) -> DataFrame:
    """Records of events that have several record numbers, such as one per victim.

    Two records belong together if crime and district agree, their times are at most
    ``within`` minutes apart, and they have the same coordinates or addresses with the
    same digits and at most ``edits`` differing characters. An event is all that is
    connected this way, named by its smallest record number. Records without a
    readable time, or with neither place nor address, stay alone. Records alike in
    all of these count as one sighting, however many they are.
    """
    ensure_checkpoint_dir(records.sparkSession)
    place = [F.when(is_located(), F.col(c)).alias(c) for c in ("lat", "lon")]
    rows = records.select(
        "dr_no", "crm_cd", "rpt_dist_no", event_minute().alias("minute"), *place, plain_address().alias("address")
    )
    seen = ["crm_cd", "rpt_dist_no", "minute", "lat", "lon", "address"]
    told = F.sha2(F.to_json(F.struct(*seen)), 256)
    usable = "minute IS NOT NULL AND crm_cd IS NOT NULL AND rpt_dist_no IS NOT NULL AND (lat IS NOT NULL OR address IS NOT NULL)"
    # Most records have no other of their kind close in time, which one sorted pass tells.
    order = Window.partitionBy("crm_cd", "rpt_dist_no").orderBy("minute")
    since, until = F.col("minute") - F.lag("minute").over(order), F.lead("minute").over(order) - F.col("minute")
    rows = rows.where(usable).withColumn("gap", F.least(since, until)).where(F.col("gap") <= within).drop("gap")
    rows = rows.withColumn("told", told).checkpoint()
    sightings = rows.groupBy("told", *seen).agg(F.min("dr_no").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()
    links = linked_sightings(sightings, within, edits).distinct().checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    named = sightings.select("told", "id", "n").join(connected_components(ends, links), "id", "left")
    named = named.withColumn("event_id", F.coalesce("component", "id"))
    sizes = named.groupBy("event_id").agg(F.sum("n").alias("event_records")).where("event_records > 1")
    events = named.select("told", "event_id").join(sizes, "event_id")
    return rows.select("dr_no", "told").join(events, "told").select("event_id", "dr_no", "event_records")


def same_event_records(spark: SparkSession, base: str) -> DataFrame:
    """Events recorded under several numbers although place or time are written differently."""
    columns = ["dr_no", "crm_cd", "rpt_dist_no", "date_occ", "time_occ", "lat", "lon", "location"]
    return repeated_events(merged_records(spark, base, columns))


SAME_EVENT_RECORDS_SQL = f"""
WITH RECURSIVE {MERGED_RECORDS_SQL},
r AS (SELECT dr_no, crm_cd, rpt_dist_no, lat, lon, {duck_located()} AS located, {duck_event_minute()} AS t,
             translate(trim(regexp_replace(location, ' +', ' ', 'g'), ' '), '{_LOWER}', '{_UPPER}') AS address FROM one),
l AS (SELECT a.dr_no AS a, b.dr_no AS b FROM r a JOIN r b
      ON a.crm_cd = b.crm_cd AND a.rpt_dist_no = b.rpt_dist_no AND a.dr_no <> b.dr_no AND abs(a.t - b.t) <= 15
      AND ((a.located AND b.located AND a.lat = b.lat AND a.lon = b.lon)
           OR (regexp_replace(a.address, '[^0-9]', '', 'g') = regexp_replace(b.address, '[^0-9]', '', 'g')
               AND levenshtein(a.address, b.address) <= 2))),
reach AS (SELECT a, b FROM l UNION SELECT reach.a, l.b FROM reach JOIN l ON l.a = reach.b)
SELECT min(b) AS event_id, a AS dr_no, count(*) AS event_records FROM reach GROUP BY a
"""


# --- method codes that occur together --------------------------------------------------------


def common_code_sets(records: DataFrame, least_records: int = 10, least_share: float = 1 / 2000) -> DataFrame:
    """Sets of two or more method codes that many records hold, and their lift.

    A set counts if at least ``least_records`` records and ``least_share`` of all
    records hold it. ``lift`` says how much more often that is than if its codes
    occurred independently. Records without codes count towards the shares.

    Sets grow by one code at a time, and only those that count grow on, as no larger
    set is more frequent than the sets within it. Records that hold the same codes, or
    the same codes after a set, are counted as one row from then on.
    """
    ensure_checkpoint_dir(records.sparkSession)
    kept = records.select(F.array_sort(distinct_tokens("mocodes")).alias("rest")).groupBy("rest")
    rows = kept.agg(F.count(F.lit(1)).alias("n")).select(F.array().cast("array<string>").alias("items"), "rest", "n").checkpoint()
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(least_records, total * least_share)
    levels = []
    while not levels or not levels[-1].isEmpty():
        grown = rows.select("items", "rest", "n", F.posexplode("rest").alias("at", "code")).select(
            F.concat("items", F.array("code")).alias("items"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n"
        )
        levels.append(grown.groupBy("items").agg(F.sum("n").alias("freq")).where(F.col("freq") >= least).checkpoint())
        # One record of 2000 holds each of these sets, which bounds their number.
        going_on = grown.where(F.size("rest") > 0).join(F.broadcast(levels[-1]), "items", "left_semi")
        rows = going_on.groupBy("items", "rest").agg(F.sum("n").alias("n")).checkpoint()
    sets = reduce(DataFrame.unionAll, levels[1:], levels[0].limit(0))
    single = levels[0].select(F.col("items")[0].alias("code"), (F.col("freq") / total).alias("share"))
    shares = sets.select("items", "freq", F.explode("items").alias("code")).join(F.broadcast(single), "code")
    return shares.groupBy("items", "freq").agg(F.product("share").alias("chance")).select(
        F.array_join("items", " ").alias("mocodes"), F.size("items").alias("n_codes"),
        F.col("freq").alias("incident_count"), (F.col("freq") / total / F.col("chance")).alias("lift"),
    )


def frequent_mocode_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sets of method codes that typically occur together, and how much more often than chance."""
    return common_code_sets(merged_records(spark, base, ["mocodes"]))


FREQUENT_MOCODE_SETS_SQL = f"""
WITH {MERGED_RECORDS_SQL},
c AS (SELECT list_sort(list_distinct(list_filter(string_split(coalesce(mocodes, ''), ' '), lambda x: x <> ''))) AS codes FROM one),
m AS (SELECT codes, unnest(range(1, 1 << len(codes))) AS mask FROM c WHERE len(codes) > 0),
s AS (SELECT list_filter(codes, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS items FROM m),
n AS (SELECT count(*) AS n FROM c),
f AS (SELECT items, count(*) AS k FROM s GROUP BY 1 HAVING count(*) >= 10 AND count(*) * 2000 >= (SELECT n FROM n)),
u AS (SELECT items, k, unnest(items) AS code FROM f WHERE len(items) > 1)
SELECT array_to_string(u.items, ' ') AS mocodes, CAST(len(u.items) AS INT) AS n_codes, u.k AS incident_count,
       u.k / n / product(o.k / n) AS lift
FROM u JOIN f o ON o.items = [u.code], n GROUP BY u.items, u.k, n
"""
