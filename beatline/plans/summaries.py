"""Daily summaries that answer any date range without the incidents they came from.

A summary holds an area's rows of one day: their number, a sketch of their distinct
places and how many victims there were of each age. Summaries of several days merge
into that of a longer period. New incidents arrive in named batches: each is
summarised on its own and stored next to the others, and a batch that is stored
again replaces itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import is_located
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_date, duck_located
from beatline.session import shared_path
from beatline.sources.tables import INCIDENT_EXTRACTS, clean_incidents, read_incident_extracts

# 2**14 registers: estimates of distinct places are off by 0.7% (standard error).
_REGISTERS = 14


def with_ages(whole: DataFrame, by_age: DataFrame, *keys: str) -> DataFrame:
    """Summaries from their (n, places) and from one row per age, both by ``keys``."""
    ages = by_age.select(*keys, F.struct("age", "n").alias("a"))
    return whole.unionByName(ages, allowMissingColumns=True).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("places", ignorenulls=True).alias("places"), F.collect_list("a").alias("ages")
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary for each value of ``keys``, its list of ages as long as they differ."""
    whole = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.hll_union_agg("places").alias("places"))
    ages = summaries.select(*keys, F.explode("ages").alias("a")).groupBy(*keys, "a.age").agg(F.sum("a.n").alias("n"))
    return with_ages(whole, ages, *keys)


def day_summaries(incidents: DataFrame) -> DataFrame:
    """(area, day, n, places, ages) of incidents with a readable occurrence date."""
    rows = incidents.where("date_occ IS NOT NULL").select(
        "area", F.col("date_occ").alias("day"), F.col("vict_age").alias("age"),
        F.when(is_located(), F.xxhash64("lat", "lon")).alias("place"),
    )
    number = F.count(F.lit(1)).alias("n")
    whole = rows.groupBy("area", "day").agg(number, F.hll_sketch_agg("place", _REGISTERS).alias("places"))
    return with_ages(whole, rows.where("age > 0").groupBy("area", "day", "age").agg(number), "area", "day")


def store_batch(incidents: DataFrame, path: str, batch: str) -> None:
    """Summarise the incidents of one batch into the table at ``path``."""
    day_summaries(incidents).write.mode("overwrite").parquet(f"{path}/batch={batch}")


def age_at(share: float) -> F.Column:
    """The smallest age that at least ``share`` of a summary's victims of known age don't exceed."""
    total = F.aggregate("ages", F.lit(0).cast("long"), lambda n, a: n + a["n"])
    # The rank travels with the fold, as an expression inside its step would be computed for every age.
    start = F.struct(
        F.lit(0).cast("long").alias("n"), F.lit(None).cast("int").alias("age"), F.ceil(F.lit(share) * total).alias("rank")
    )

    def step(seen, a):
        n = seen["n"] + a["n"]
        age = F.coalesce(seen["age"], F.when(n >= seen["rank"], a["age"]))
        return F.struct(n.alias("n"), age.alias("age"), seen["rank"].alias("rank"))

    return F.aggregate(F.array_sort("ages"), start, step)["age"].cast("double")


def described(summaries: DataFrame, *keys) -> DataFrame:
    """The figures that summaries stand for; no rows give 0 and NULL ages."""
    return summaries.select(
        *keys,
        F.coalesce("n", F.lit(0)).alias("incident_count"),
        F.coalesce(F.hll_sketch_estimate("places"), F.lit(0)).cast("double").alias("distinct_places"),
        age_at(0.5).alias("median_age"),
        age_at(0.9).alias("p90_age"),
    )


def summary_between(stored: DataFrame, first_day, last_day) -> DataFrame:
    """Each area's figures for the days from ``first_day`` to ``last_day``."""
    return described(merge_summaries(stored.where(F.col("day").between(F.lit(first_day), F.lit(last_day))), "area"), "area")


def trailing_months(stored: DataFrame, months: int = 12) -> DataFrame:
    """Each area's figures for the ``months`` months up to every month of its history.

    Days merge into months first, so each of the longer periods merges a few rows.
    """
    month = F.year("day") * 12 + F.month("day") - 1
    monthly = merge_summaries(stored.withColumn("m", month), "area", "m")
    history = monthly.groupBy("area").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    every = history.select("area", F.explode(F.sequence("first", "last")).alias("m"))
    reach = F.explode(F.sequence(F.col("m"), F.col("m") + (months - 1)))
    periods = merge_summaries(monthly.withColumn("m", reach), "area", "m")
    start = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return described(every.join(periods, ["area", "m"], "left").withColumn("month", start), "area", "month")


def rolling_year_summary_by_area(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Distinct places and victim ages per area over the trailing twelve months, from stored daily summaries."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    path = output or shared_path(spark, "tables", f"daily_summaries-{tag}")
    for name in INCIDENT_EXTRACTS:
        store_batch(clean_incidents(read_incident_extracts(spark, base, [name])), path, name)
    return trailing_months(spark.read.parquet(path))


# The exact figures that the summaries estimate.
ROLLING_YEAR_SUMMARY_BY_AREA_SQL = f"""
WITH i AS (SELECT area, {duck_date('date_occ')} AS d, CASE WHEN {duck_located()} THEN (lat, lon) END AS place,
                  CASE WHEN vict_age > 0 THEN vict_age END AS age FROM {INCIDENTS_ALL}),
h AS (SELECT area, unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH)) AS month
      FROM i WHERE d IS NOT NULL GROUP BY 1)
SELECT h.area, CAST(h.month AS DATE) AS month, count(i.d) AS incident_count, CAST(count(DISTINCT i.place) AS DOUBLE) AS distinct_places,
       CAST(quantile_disc(i.age, 0.5) AS DOUBLE) AS median_age, CAST(quantile_disc(i.age, 0.9) AS DOUBLE) AS p90_age
FROM h LEFT JOIN i ON i.area = h.area AND i.d >= h.month - INTERVAL 11 MONTH AND i.d < h.month + INTERVAL 1 MONTH
GROUP BY 1, 2
"""
