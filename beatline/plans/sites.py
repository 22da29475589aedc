"""Places for further police stations, chosen one after the other."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import EARTH_RADIUS_KM, haversine_km, is_located
from beatline.functions.geo import axes_km
from beatline.operators import nearest_sites
from beatline.plans import inputs
from beatline.plans.calendar import grid_cell
from beatline.plans.stations import station_sites
from beatline.session import ensure_checkpoint_dir

# No two places on Earth are further apart.
_FARTHEST_KM = math.pi * EARTH_RADIUS_KM
_LEVELS = math.ceil(math.log2(2 * _FARTHEST_KM))


def place_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """(lat, lon, n, km): located rows per coordinate, and its distance to a station."""
    places = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    sites = station_sites(stations).where("site_lat IS NOT NULL AND site_lon IS NOT NULL")
    if sites.isEmpty():
        return places.withColumn("km", F.lit(_FARTHEST_KM))
    near = nearest_sites(places, sites, site_cols=["station_id"], distance_col="km")
    return near.groupBy("lat", "lon").agg(F.max("n").alias("n"), F.min("km").alias("km"))


def best_cell(places: DataFrame, cells: DataFrame):
    """The cell whose centre saves incidents most kilometres to their nearest site.

    A cell only helps places closer to it than to what they have. Each place looks
    for such cells in a grid as coarse as its own distance, in eight grid cells at
    most, and savings are added up per cell before anything is shuffled.
    """
    level = F.greatest(F.ceil(F.log2(2 * F.col("km"))), F.lit(0))
    seeking = places.where("km > 0").withColumn("level", level.cast("int"))
    offered = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))))
    side, reach = F.pow(F.lit(2.0), F.col("level")), F.col("km") + 1e-6
    for name, x, centre in zip("xyz", axes_km(), axes_km("site_lat", "site_lon")):
        seeking = seeking.withColumn(name, F.explode(F.sequence(F.floor((x - reach) / side), F.floor((x + reach) / side))))
        offered = offered.withColumn(name, F.floor(centre / side))
    saved = F.col("km") - haversine_km("lat", "lon", "site_lat", "site_lon")
    savings = seeking.join(offered, ["level", "x", "y", "z"]).select("cell_lat", "cell_lon", (F.col("n") * saved).alias("km"))
    every = cells.select("cell_lat", "cell_lon", F.lit(0.0).alias("km")).unionAll(savings.where("km > 0"))
    total = every.groupBy("cell_lat", "cell_lon").agg(F.sum("km").alias("km"))
    return total.orderBy(F.col("km").desc(), "cell_lat", "cell_lon").first()


def choose_sites(incidents: DataFrame, stations: DataFrame, n_sites: int = 5) -> DataFrame:
    """``n_sites`` cells, each the best addition to the stations and the cells before it.

    Candidates are the 0.01-degree cells with located incidents, a site their
    centre; ties go to the smaller ``cell_lat``, then ``cell_lon``.
    ``avg_distance_km`` is the incidents' mean distance to their nearest station or
    chosen site. Fewer candidates give fewer rows.
    """
    spark = incidents.sparkSession
    ensure_checkpoint_dir(spark)
    places = place_distances(incidents, stations).checkpoint()
    cell = [grid_cell(c).alias(f"cell_{c}") for c in ("lat", "lon")]
    centre = [((F.col(f"cell_{c}") + 0.5) / 100).alias(f"site_{c}") for c in ("lat", "lon")]
    cells = places.select(*cell).distinct().select("cell_lat", "cell_lon", *centre).checkpoint()
    chosen = []
    for rank in range(1, n_sites + 1):
        best = best_cell(places, cells)
        if best is None:
            break
        site = [F.lit((best[c] + 0.5) / 100) for c in ("cell_lat", "cell_lon")]
        places = places.withColumn("km", F.least("km", haversine_km("lat", "lon", *site)))
        mean = places.agg(F.sum(F.col("n") * F.col("km")) / F.sum("n")).first()[0]
        chosen.append((rank, best.cell_lat, best.cell_lon, mean))
        cells = cells.where((F.col("cell_lat") != best.cell_lat) | (F.col("cell_lon") != best.cell_lon))
    return spark.createDataFrame(chosen, "site_rank int, cell_lat int, cell_lon int, avg_distance_km double")


def new_station_sites(spark: SparkSession, base: str) -> DataFrame:
    """Where five more stations would bring incidents closest to a station."""
    return choose_sites(inputs.incidents(spark, base), inputs.stations(spark, base))
