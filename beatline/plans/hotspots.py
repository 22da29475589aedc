"""Where incidents are denser, or have lately become denser, than chance explains.

Incidents are counted per 0.01-degree cell first. All further work is on cells,
whose number depends on the area covered and not on the number of incidents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import is_located
from beatline.plans import inputs
from beatline.plans.calendar import grid_cell
from beatline.plans.curation import merged_records
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_located
from beatline.session import ensure_checkpoint_dir

_CELL = ["cell_lat", "cell_lon"]


def located_cells(incidents: DataFrame) -> DataFrame:
    """Incidents with a known place, with the cell they lie in."""
    return incidents.where(is_located()).withColumns({"cell_lat": grid_cell("lat"), "cell_lon": grid_cell("lon")})


def neighbourhoods(cells: DataFrame, reach: int) -> DataFrame:
    """Each cell of ``cells`` with its values, once for every cell at most ``reach`` away.

    ``cell_lat`` and ``cell_lon`` are those of the cell looking on, ``ring`` how far away it is.
    """
    offsets = F.array(*map(F.lit, range(-reach, reach + 1)))
    spread = cells.withColumn("_dy", F.explode(offsets)).withColumn("_dx", F.explode(offsets))
    return spread.withColumns({
        "cell_lat": F.col("cell_lat") + F.col("_dy"),
        "cell_lon": F.col("cell_lon") + F.col("_dx"),
        "ring": F.greatest(F.abs("_dy"), F.abs("_dx")),
    }).drop("_dy", "_dx")


# --- cells with crowded surroundings -----------------------------------------------------

# One-sided 1% level of the normal distribution.
SIGNIFICANT_Z = 2.326


def crowded_cells(incidents: DataFrame, least_z: float = SIGNIFICANT_Z) -> DataFrame:
    """Every cell with incidents, and how far its neighbourhood's count lies above the average.

    The neighbourhood is the cell and the existing cells that touch it. ``z_score``
    is the local Gi* statistic, NULL where it isn't defined (one cell, equal counts,
    or a neighbourhood of all cells).
    """
    cells = located_cells(incidents).groupBy(*_CELL).agg(F.count(F.lit(1)).alias("incident_count"))
    around = neighbourhoods(cells, 1).groupBy(*_CELL).agg(F.sum("incident_count").alias("x"), F.count(F.lit(1)).alias("k"))
    whole = cells.agg(
        F.count(F.lit(1)).alias("n"), F.avg("incident_count").alias("mean"), F.stddev_pop("incident_count").alias("spread")
    )
    rows = cells.join(around, _CELL).crossJoin(F.broadcast(whole))
    free = F.when(F.col("n") > 1, F.col("k") * (F.col("n") - F.col("k")) / (F.col("n") - 1))
    unit = F.col("spread") * F.sqrt(free)
    z = F.when(unit > 0, (F.col("x") - F.col("k") * F.col("mean")) / unit)
    return rows.select(*_CELL, "incident_count", z.alias("z_score"), F.coalesce(z >= least_z, F.lit(False)).alias("is_hotspot"))


def significant_hotspot_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells whose neighbourhood holds significantly more incidents than the city's cells do on average."""
    return crowded_cells(inputs.incidents(spark, base))


SIGNIFICANT_HOTSPOT_CELLS_SQL = f"""
WITH c AS (SELECT CAST(floor(round(lat * 10000) / 100) AS INT) AS cell_lat, CAST(floor(round(lon * 10000) / 100) AS INT) AS cell_lon,
                  count(*) AS x FROM {INCIDENTS_ALL} WHERE {duck_located()} GROUP BY 1, 2),
g AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM c),
a AS (SELECT c.cell_lat, c.cell_lon, c.x, sum(b.x) AS bx, count(*) AS k
      FROM c JOIN c b ON abs(b.cell_lat - c.cell_lat) <= 1 AND abs(b.cell_lon - c.cell_lon) <= 1 GROUP BY ALL),
z AS (SELECT cell_lat, cell_lon, x, CASE WHEN n > 1 AND s > 0 AND k < n THEN (bx - k * m) / (s * sqrt(k * (n - k) / (n - 1))) END AS z
      FROM a, g)
SELECT cell_lat, cell_lon, x AS incident_count, z AS z_score, coalesce(z >= 2.326, false) AS is_hotspot FROM z
"""


# --- clusters that emerge ------------------------------------------------------------------


class Scan(NamedTuple):
    """Settings of the search; p-values compare with ``shuffles`` random orders of the dates."""

    days: int = 364
    reach: int = 3
    weeks: int = 4
    shuffles: int = 999
    least_score: float = 0.001


def recent_counts(records: DataFrame, settings: Scan = Scan()) -> DataFrame:
    """Per cell, its records in the period (``total``) and by recent weeks (``recent``, last week first)."""
    ensure_checkpoint_dir(records.sparkSession)
    dated = located_cells(records).where("date_occ IS NOT NULL")
    daily = dated.groupBy(*_CELL, F.unix_date("date_occ").alias("day")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    last = daily.agg(F.max("day").alias("last"))
    aged = daily.crossJoin(F.broadcast(last)).withColumn("age", F.col("last") - F.col("day")).where(F.col("age") < settings.days)
    weekly = [F.sum(F.when(F.floor(F.col("age") / 7) == w, F.col("n")).otherwise(0)) for w in range(settings.weeks)]
    return aged.groupBy(*_CELL).agg(F.sum("n").alias("total"), F.array(*weekly).alias("recent"))


def likelihood_gain(observed, expected, total):
    """How much better a raised rate inside a block explains ``observed`` records; 0 if it isn't raised."""
    outside = np.maximum(total - observed, 1)  # times 0 where nothing is left outside
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = observed * np.log(observed / expected) + (total - observed) * np.log(outside / (total - expected))
    return np.where(observed > expected, gain, 0.0)


class Blocks(NamedTuple):
    """The blocks around every cell: places of their cells in ``near``, nearest ring first."""

    near: np.ndarray
    starts: np.ndarray
    ends: np.ndarray  # one column per reach

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of the rows of ``values`` over each cell's blocks, as (cell, reach, column)."""
        running = np.zeros((len(self.near) + 1, values.shape[1]), dtype=np.int64)
        np.cumsum(values[self.near], axis=0, out=running[1:])
        return running[self.ends] - running[self.starts][:, None]


def find_blocks(cells: np.ndarray, reach: int) -> Blocks:
    """Blocks among existing cells, given as (cell_lat, cell_lon) rows."""
    place = {tuple(c): i for i, c in enumerate(cells.tolist())}
    steps = [(dy, dx) for dy in range(-reach, reach + 1) for dx in range(-reach, reach + 1)]
    steps.sort(key=lambda s: max(map(abs, s)))
    near, starts, ends = [], [], []
    for y, x in cells.tolist():
        found = [(max(abs(dy), abs(dx)), place[y + dy, x + dx]) for dy, dx in steps if (y + dy, x + dx) in place]
        starts.append(len(near))
        ends.append([len(near) + sum(ring <= r for ring, _ in found) for r in range(reach + 1)])
        near += [i for _, i in found]
    return Blocks(np.array(near, dtype=np.int64), np.array(starts, dtype=np.int64), np.array(ends, dtype=np.int64))


def scan_scores(blocks: Blocks, totals: np.ndarray, recent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(observed, expected, score) of every cell, reach and number of weeks."""
    n = totals.sum()
    observed = blocks.sums(np.cumsum(recent, axis=1))
    expected = blocks.sums(totals[:, None]) * np.cumsum(recent.sum(axis=0)) / n
    return observed, expected, likelihood_gain(observed, expected, n)


def shuffled_weeks(rng: np.random.Generator, totals: np.ndarray, weekly: np.ndarray) -> np.ndarray:
    """Recent records by cell and week when dates are dealt out to records at random.

    From a billion records on, each week is drawn with replacement; at that size the
    difference doesn't show in a p-value.
    """
    left, weeks = totals.copy(), []
    for records in weekly:
        if totals.sum() < 10**9:
            weeks.append(rng.multivariate_hypergeometric(left, records, method="marginals"))
        else:
            weeks.append(np.minimum(rng.multinomial(records, left / left.sum()), left))
        left -= weeks[-1]
    return np.stack(weeks, axis=1)


def emerging_clusters(records: DataFrame, settings: Scan = Scan()) -> DataFrame:
    """Per cell, the block around it and the recent weeks with the most surprising rise, if any.

    A space-time scan: every cell, reach and number of weeks is a candidate. Its score
    is the likelihood gain of a raised rate over the one that its share of all
    records suggests. ``p_value`` is the share of random orders of the dates in which
    the highest score anywhere is at least as high. The orders are dealt out to
    Spark tasks; each works on the counts per cell only.
    """
    spark = records.sparkSession
    schema = "cell_lat int, cell_lon int, reach int, weeks int, observed long, expected double, score double, p_value double"
    cells = recent_counts(records, settings).orderBy(*_CELL).collect()
    if not cells:
        return spark.createDataFrame([], schema)
    at = np.array([(r.cell_lat, r.cell_lon) for r in cells])
    totals, recent = np.array([r.total for r in cells]), np.array([r.recent for r in cells])
    blocks = find_blocks(at, settings.reach)
    shared = spark.sparkContext.broadcast((tuple(blocks), totals, recent.sum(axis=0)))

    def highest_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, totals, weekly = shared.value
        for batch in batches:
            scores = []
            for number in batch["id"]:
                weeks = shuffled_weeks(np.random.default_rng([7, number]), totals, weekly)
                scores.append(scan_scores(Blocks(*blocks), totals, weeks)[2].max())
            yield pd.DataFrame({"score": scores})

    orders = spark.range(settings.shuffles, numPartitions=min(settings.shuffles, 64))
    by_chance = np.sort([r.score for r in orders.mapInPandas(highest_scores, "score double").collect()])

    observed, expected, scores = scan_scores(blocks, totals, recent)
    flat = scores.reshape(len(at), -1)
    best = flat.argmax(axis=1)  # the first of equal ones: smaller reach, then fewer weeks
    rows = []
    for i in np.flatnonzero(flat.max(axis=1) > settings.least_score):
        reach, weeks = divmod(int(best[i]), settings.weeks)
        score = float(flat[i, best[i]])
        as_high = len(by_chance) - int(np.searchsorted(by_chance, score * (1 - 1e-12)))
        found = int(observed[i, reach, weeks]), float(expected[i, reach, weeks])
        rows.append((*at[i].tolist(), reach, weeks + 1, *found, score, (1 + as_high) / (1 + len(by_chance))))
    return spark.createDataFrame(rows, schema)


def emerging_incident_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Places where incidents have recently become more frequent than chance explains."""
    return emerging_clusters(merged_records(spark, base, ["lat", "lon", "date_occ"]))
