"""How incidents follow each other: at a place, over months, and from event to report."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import hhmm_minutes, is_located
from beatline.plans import inputs
from beatline.plans.curation import MERGED_RECORDS_SQL, merged_records
from beatline.plans.sql_parts import duck_date, duck_event_minute, duck_located
from beatline.session import ensure_checkpoint_dir


def event_minute() -> F.Column:
    """Minutes from 1970 to an incident's date and time; NULL if either is unreadable."""
    return F.unix_date("date_occ").cast("long") * 1440 + hhmm_minutes("time_occ")


# --- the incident before at the same place -------------------------------------------------

# Busy places are cut into periods of so many minutes (30 days).
_PERIOD = 43_200


def last_before(records: DataFrame) -> DataFrame:
    """Each record with the latest one strictly before it at its exact coordinates.

    Records of one place and minute count as one moment. A place's moments are
    ordered within periods; only the last moment of each period is handed to the
    next one, so no task orders a busy place as a whole. Records without a place or
    time keep their row, with nulls.
    """
    ensure_checkpoint_dir(records.sparkSession)
    minute = F.when(is_located(), event_minute())
    rows = records.select("dr_no", "lat", "lon", minute.alias("minute")).checkpoint()
    place = ["lat", "lon"]
    moments = (
        rows.where("minute IS NOT NULL")
        .groupBy(*place, F.floor(F.col("minute") / _PERIOD).alias("period"), "minute")
        .agg(F.min("dr_no").alias("first"))
    )
    moment = F.struct("minute", "first")
    ends = moments.groupBy(*place, "period").agg(F.max(moment).alias("end"))
    handed = ends.select(*place, "period", F.lag("end").over(Window.partitionBy(*place).orderBy("period")).alias("handed"))
    inside = F.lag(moment).over(Window.partitionBy(*place, "period").orderBy("minute"))
    known = moments.withColumn("inside", inside).join(handed, [*place, "period"])
    before = known.select(*place, "minute", F.coalesce("inside", "handed").alias("before"))
    timed = rows.where("minute IS NOT NULL").join(before, [*place, "minute"], "left")
    found = timed.select(
        "dr_no", F.col("before.first").alias("previous_dr_no"), (F.col("minute") - F.col("before.minute")).alias("minutes_since")
    )
    others = rows.where("minute IS NULL").select("dr_no", F.lit(None).cast("string"), F.lit(None).cast("long"))
    return found.unionAll(others)


def previous_incident_at_place(spark: SparkSession, base: str) -> DataFrame:
    """For every current record, the last earlier incident at its place and the minutes since."""
    return last_before(merged_records(spark, base, ["dr_no", "date_occ", "time_occ", "lat", "lon"]))


PREVIOUS_INCIDENT_AT_PLACE_SQL = f"""
WITH {MERGED_RECORDS_SQL},
e AS (SELECT dr_no, lat, lon, CASE WHEN {duck_located()} THEN {duck_event_minute()} END AS t FROM one),
d AS (SELECT lat, lon, t, min(dr_no) AS f FROM e WHERE t IS NOT NULL GROUP BY ALL),
p AS (SELECT lat, lon, t, lag(f) OVER w AS f, lag(t) OVER w AS pt FROM d WINDOW w AS (PARTITION BY lat, lon ORDER BY t))
SELECT e.dr_no, p.f AS previous_dr_no, e.t - p.pt AS minutes_since
FROM e LEFT JOIN p ON p.lat = e.lat AND p.lon = e.lon AND p.t = e.t
"""


# --- lasting changes of level ----------------------------------------------------------------


def best_runs(counts: list[int], least: int = 12) -> list[int]:
    """Where the runs of a monthly series start, such that they explain it best.

    The total of squared differences from the runs' means, and a price for each run
    after the first, is smallest. The price is three times the month-to-month
    variance times ln(n). Among equal totals, fewer runs win, then earlier starts.
    """
    n = len(counts)
    if n < 2 * least:
        return [0]
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)
    variance = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (2 * (n - 1))
    price = 3 * variance * math.log(n)

    def cost(start: int, end: int) -> float:
        total, length = sums[end] - sums[start], end - start
        return ((squares[end] - squares[start]) * length - total * total) / length

    best = {0: (-price, [])}  # of the months before each end: total and starts
    for end in range(least, n + 1):
        for start in [s for s in best if s <= end - least]:
            total, starts = best[start][0] + price + cost(start, end), [*best[start][1], start]
            if end not in best:
                best[end] = total, starts
                continue
            other, others = best[end]
            equal = abs(total - other) <= 1e-9 * max(abs(total), abs(other))
            if (len(starts), starts) < (len(others), others) if equal else total < other:
                best[end] = total, starts
    return best[n][1]


def level_shifts(incidents: DataFrame, least: int = 12) -> DataFrame:
    """Months in which an area's monthly count changed for ``least`` months or longer.

    Incidents are counted per area and month first; each area's series, as long as
    the calendar, is then cut by dynamic programming.
    """
    month = F.year("date_occ") * 12 + F.month("date_occ") - 1
    monthly = incidents.where("date_occ IS NOT NULL").groupBy("area", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        first, found = int(rows["month"].min()), []
        counts = [0] * (int(rows["month"].max()) - first + 1)
        for month, n in zip(rows["month"], rows["n"]):
            counts[month - first] = int(n)
        edges = [*best_runs(counts, least), len(counts)]
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        for start, before, after in zip(edges[1:], means, means[1:]):
            found.append((rows["area"].iloc[0], date((first + start) // 12, (first + start) % 12 + 1, 1), before, after))
        return pd.DataFrame(found, columns=["area", "shift_month", "mean_before", "mean_after"])

    return monthly.groupBy("area").applyInPandas(shifts, "area int, shift_month date, mean_before double, mean_after double")


def incident_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Months in which an area's monthly level of incidents changed for a year or longer."""
    return level_shifts(inputs.incidents(spark, base))


# --- incidents not reported yet ------------------------------------------------------------


def nowcast(records: DataFrame) -> DataFrame:
    """Monthly counts, raised by what earlier months gained from reports that came later.

    Only counts per occurrence month and reporting delay are kept, so all further
    steps are on as many rows as there are pairs of months.
    """
    ensure_checkpoint_dir(records.sparkSession)
    happened, reported = (F.year(c) * 12 + F.month(c) - 1 for c in ("date_occ", "date_rptd"))
    counted = records.groupBy(happened.alias("m"), (reported - happened).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.where("m IS NOT NULL AND delay >= 0").checkpoint()
    last = counted.agg(F.max(F.col("m") + F.col("delay")).alias("last"))
    months = counted.groupBy("m").agg(F.sum("n").alias("reported_count")).crossJoin(F.broadcast(last))
    grid = months.select("m", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("m"))).alias("delay"))
    by_delay = Window.partitionBy("m").orderBy("delay")
    known = grid.join(counted, ["m", "delay"], "left").withColumn("c", F.sum(F.coalesce("n", F.lit(0))).over(by_delay))
    pairs = known.withColumn("next", F.lead("c").over(by_delay)).where("next IS NOT NULL")
    growth = pairs.groupBy("delay").agg(F.when(F.sum("c") > 0, F.sum("next") / F.sum("c")).otherwise(1.0).alias("growth"))
    ahead = Window.orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, 0)
    factors = growth.select(F.col("delay").alias("since"), F.product("growth").over(ahead).alias("factor"))
    found = months.join(factors, F.col("last") - F.col("m") == F.col("since"), "left")
    return found.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "reported_count",
        (F.col("reported_count") * F.coalesce("factor", F.lit(1.0))).alias("expected_count"),
    )


def nowcast_monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts corrected for incidents that have happened but are not reported yet."""
    return nowcast(merged_records(spark, base, ["date_occ", "date_rptd"]))


NOWCAST_MONTHLY_COUNTS_SQL = f"""
WITH {MERGED_RECORDS_SQL},
d AS (SELECT {duck_date('date_occ')} AS o, {duck_date('date_rptd')} AS r FROM one),
i AS (SELECT year(o) * 12 + month(o) - 1 AS m, year(r) * 12 + month(r) - 1 AS r FROM d WHERE o IS NOT NULL AND r IS NOT NULL),
k AS (SELECT m, r - m AS j FROM i WHERE r >= m),
t AS (SELECT max(m + j) AS t FROM k),
s AS (SELECT j, (SELECT count(*) FROM k WHERE k.j <= g.j AND k.m + g.j + 1 <= t) AS c,
             (SELECT count(*) FROM k WHERE k.j <= g.j + 1 AND k.m + g.j + 1 <= t) AS n
      FROM t, (SELECT unnest(range((SELECT max(m + j) - min(m) + 1 FROM k))) AS j) g),
f AS (SELECT j, CASE WHEN c > 0 THEN n / c ELSE 1 END AS g FROM s),
c AS (SELECT m, count(*) AS n FROM k GROUP BY 1)
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, n AS reported_count,
       n * (SELECT product(g) FROM f, t WHERE f.j >= t - c.m) AS expected_count FROM c
"""
