"""Profiles of crimes, areas and places: bands, shares, code pairs, hotspots.

Every aggregate first reduces rows to the distinct values it reads (for
example ``(crm_cd, mocodes)`` before tokens are exploded), so exploding and
pairing run over far fewer rows than the incident table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import distinct_tokens, is_located
from beatline.operators import top_k, top_n_per_group
from beatline.plans import inputs
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_date, duck_located

# Victim age bands (inclusive bounds); ages 0, negative or unknown are 'unknown'.
AGE_BANDS = [("1-17", 1, 17), ("18-29", 18, 29), ("30-44", 30, 44), ("45-64", 45, 64), ("65+", 65, None)]


def _n() -> F.Column:
    return F.count(F.lit(1))


def age_band(c: str = "vict_age") -> F.Column:
    age = F.col(c)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("unknown")


def age_bands(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("crm_cd", age_band().alias("age_band")).agg(_n().alias("incident_count"))


def victim_age_bands_by_crime(spark: SparkSession, base: str) -> DataFrame:
    """Incident counts per crime code and victim age band."""
    return age_bands(inputs.incidents(spark, base))


VICTIM_AGE_BANDS_BY_CRIME_SQL = f"""
SELECT crm_cd, CASE WHEN vict_age BETWEEN 1 AND 17 THEN '1-17' WHEN vict_age BETWEEN 18 AND 29 THEN '18-29'
  WHEN vict_age BETWEEN 30 AND 44 THEN '30-44' WHEN vict_age BETWEEN 45 AND 64 THEN '45-64'
  WHEN vict_age >= 65 THEN '65+' ELSE 'unknown' END AS age_band, count(*) AS incident_count
FROM {INCIDENTS_ALL} GROUP BY 1, 2
"""


def _sex_share(code: str) -> F.Column:
    return F.avg(F.coalesce((F.col("vict_sex") == code).cast("double"), F.lit(0.0)))


def victim_profiles(incidents: DataFrame) -> DataFrame:
    share = _sex_share
    return incidents.groupBy("crm_cd").agg(
        _n().alias("incident_count"),
        F.avg(F.when(F.col("vict_age") > 0, F.col("vict_age"))).alias("avg_victim_age"),
        share("F").alias("female_share"),
        share("M").alias("male_share"),
    )


def victim_profile_by_crime(spark: SparkSession, base: str) -> DataFrame:
    """Per crime code: incidents, mean victim age and female and male shares."""
    return victim_profiles(inputs.incidents(spark, base))


VICTIM_PROFILE_BY_CRIME_SQL = f"""
SELECT crm_cd, count(*) AS incident_count, avg(CASE WHEN vict_age > 0 THEN vict_age END) AS avg_victim_age,
       avg(CASE WHEN vict_sex = 'F' THEN 1.0 ELSE 0.0 END) AS female_share,
       avg(CASE WHEN vict_sex = 'M' THEN 1.0 ELSE 0.0 END) AS male_share
FROM {INCIDENTS_ALL} GROUP BY 1
"""


def most_frequent_text(df: DataFrame, keys: list[str], text: str, count_col: str = "_c") -> DataFrame:
    """Per ``keys``: the total of ``count_col`` and the ``text`` with the largest
    count (ties to the smaller text in code-point order)."""
    return df.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col),
        F.min_by(text, F.struct((-F.col(count_col)).alias("c"), F.col(text).alias("t"))).alias(text),
    )


def top_crime_types(incidents: DataFrame, n: int = 5) -> DataFrame:
    per_text = incidents.groupBy("area", "crm_cd", "crm_cd_desc").agg(_n().alias("_c"))
    per_code = most_frequent_text(per_text, ["area", "crm_cd"], "crm_cd_desc")
    ranked = top_n_per_group(per_code, ["area"], [F.col("_c").desc(), F.col("crm_cd").asc()], n, "type_rank")
    return ranked.select("area", "crm_cd", "crm_cd_desc", F.col("_c").alias("incident_count"), "type_rank")


def top_crime_types_per_area(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent crime codes of each area, with their usual text."""
    return top_crime_types(inputs.incidents(spark, base))


TOP_CRIME_TYPES_PER_AREA_SQL = f"""
WITH t AS (SELECT area, crm_cd, crm_cd_desc, count(*) AS c FROM {INCIDENTS_ALL} GROUP BY 1, 2, 3),
p AS (SELECT area, crm_cd, sum(c) AS incident_count, arg_min(crm_cd_desc, (-c, crm_cd_desc)) AS crm_cd_desc FROM t GROUP BY 1, 2)
SELECT area, crm_cd, crm_cd_desc, incident_count, type_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY incident_count DESC, crm_cd) AS INT) AS type_rank FROM p)
WHERE type_rank <= 5
"""


def code_pairs(incidents: DataFrame) -> DataFrame:
    """Unordered pairs of distinct crime codes recorded on one row, and row counts."""
    codes = ["crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"]
    combos = incidents.groupBy(*codes).agg(_n().alias("_c"))
    arr = F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda x: x.isNotNull())))
    pairs = F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("code_a"), y.alias("code_b")),
            ),
        )
    )
    exploded = combos.select(F.explode(pairs).alias("p"), "_c")
    return exploded.groupBy(F.col("p.code_a").alias("code_a"), F.col("p.code_b").alias("code_b")).agg(
        F.sum("_c").alias("incident_count")
    )


def crime_code_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Rows holding each pair of distinct crime codes."""
    return code_pairs(inputs.incidents(spark, base))


CRIME_CODE_COOCCURRENCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4 FROM {INCIDENTS_ALL}),
c AS (SELECT DISTINCT rid, v FROM (
  SELECT rid, crm_cd_1 AS v FROM r UNION ALL SELECT rid, crm_cd_2 FROM r
  UNION ALL SELECT rid, crm_cd_3 FROM r UNION ALL SELECT rid, crm_cd_4 FROM r) WHERE v IS NOT NULL)
SELECT a.v AS code_a, b.v AS code_b, count(*) AS incident_count
FROM c a JOIN c b ON a.rid = b.rid AND a.v < b.v GROUP BY 1, 2
"""


def mocode_pairs(incidents: DataFrame) -> DataFrame:
    exploded = incidents.select("crm_cd", F.explode(distinct_tokens("mocodes")).alias("mocode"))
    return exploded.groupBy("crm_cd", "mocode").agg(_n().alias("incident_count"))


def mocode_counts_by_crime(spark: SparkSession, base: str) -> DataFrame:
    """Rows per crime code and method code."""
    return mocode_pairs(inputs.incidents(spark, base))


_TOKENS = f"""tok AS (SELECT DISTINCT rid, crm_cd, t AS mocode FROM (
  SELECT rid, crm_cd, unnest(string_split_regex(coalesce(mocodes, ''), ' +')) AS t
  FROM (SELECT row_number() OVER () AS rid, crm_cd, mocodes FROM {INCIDENTS_ALL})) WHERE t <> '')"""

MOCODE_COUNTS_BY_CRIME_SQL = f"""
WITH {_TOKENS} SELECT crm_cd, mocode, count(*) AS incident_count FROM tok GROUP BY 1, 2
"""


def area_names(incidents: DataFrame) -> DataFrame:
    per_name = incidents.groupBy("area", "area_name").agg(_n().alias("_c"))
    out = per_name.groupBy("area").agg(
        F.sort_array(F.collect_list("area_name")).alias("area_names"), F.sum("_c").alias("incident_count")
    )
    return out.select("area", "area_names", F.size("area_names").alias("n_names"), "incident_count")


def area_name_consistency(spark: SparkSession, base: str) -> DataFrame:
    """The names each area number is recorded with."""
    return area_names(inputs.incidents(spark, base))


AREA_NAME_CONSISTENCY_SQL = f"""
SELECT area, list_sort(list_distinct(list(area_name))) AS area_names, CAST(count(DISTINCT area_name) AS INT) AS n_names,
       count(*) AS incident_count FROM {INCIDENTS_ALL} GROUP BY 1
"""


def hotspots(incidents: DataFrame, k: int = 20) -> DataFrame:
    per_text = incidents.where(is_located()).groupBy("lat", "lon", "location").agg(_n().alias("_c"))
    per_place = most_frequent_text(per_text, ["lat", "lon"], "location")
    order = [F.col("_c").desc(), F.col("lat").asc(), F.col("lon").asc()]
    best = top_k(per_place, order, k, "hotspot_rank")
    return best.select("lat", "lon", F.col("_c").alias("incident_count"), "hotspot_rank", "location")


def hotspot_addresses(spark: SparkSession, base: str) -> DataFrame:
    """The twenty coordinates with most incidents, with their usual address text."""
    return hotspots(inputs.incidents(spark, base))


HOTSPOT_ADDRESSES_SQL = f"""
WITH t AS (SELECT lat, lon, location, count(*) AS c FROM {INCIDENTS_ALL} WHERE {duck_located()} GROUP BY 1, 2, 3),
p AS (SELECT lat, lon, sum(c) AS incident_count, arg_min(location, (-c, location)) AS location FROM t GROUP BY 1, 2)
SELECT lat, lon, incident_count, CAST(row_number() OVER (ORDER BY incident_count DESC, lat, lon) AS INT) AS hotspot_rank, location
FROM p ORDER BY incident_count DESC, lat, lon LIMIT 20
"""


# --- approximate aggregates --------------------------------------------------------------


def distinct_places(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct coordinates per (area, year).

    Each coordinate pair is hashed to one 64-bit value first; ``rsd`` 0.01
    keeps the estimate well inside a 5% error.
    """
    located = incidents.where(is_located())
    return located.groupBy("area", F.year("date_occ").alias("year")).agg(
        F.approx_count_distinct(F.xxhash64("lat", "lon"), rsd).cast("double").alias("distinct_places")
    )


def approx_distinct_places_by_area_year(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct incident coordinates per area and year."""
    return distinct_places(inputs.incidents(spark, base))


EXACT_DISTINCT_PLACES_BY_AREA_YEAR_SQL = f"""
SELECT area, CAST(year({duck_date('date_occ')}) AS INT) AS year, CAST(count(DISTINCT (lat, lon)) AS DOUBLE) AS distinct_places
FROM {INCIDENTS_ALL} WHERE {duck_located()} GROUP BY 1, 2
"""


def frequent_mocodes(incidents: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Method codes on at least ``min_share`` of all rows, with their share.

    Token counts are exact: a partial aggregate leaves one row per code and
    task, and the row total arrives as a one-row broadcast.
    """
    tokens = incidents.select(F.explode(distinct_tokens("mocodes")).alias("mocode"))
    per_token = tokens.groupBy("mocode").agg(_n().alias("_c"))
    total = incidents.agg(_n().alias("_total"))
    shares = per_token.crossJoin(F.broadcast(total)).select("mocode", (F.col("_c") / F.col("_total")).alias("share"))
    return shares.where(F.col("share") >= min_share)


def approx_frequent_mocodes(spark: SparkSession, base: str) -> DataFrame:
    """Method codes on at least one percent of rows, with their share."""
    return frequent_mocodes(inputs.incidents(spark, base))


FREQUENT_MOCODES_SQL = f"""
WITH {_TOKENS}
SELECT mocode, count(*) / (SELECT count(*) FROM {INCIDENTS_ALL}) AS share FROM tok GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM {INCIDENTS_ALL}) >= 0.01
"""


def median_ages(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    aged = incidents.where(F.col("vict_age") > 0)
    return aged.groupBy("crm_cd").agg(
        _n().alias("n_victims"), F.percentile_approx("vict_age", 0.5, accuracy).cast("double").alias("median_age")
    )


def approx_median_victim_age_by_crime(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median victim age per crime code."""
    return median_ages(inputs.incidents(spark, base))
