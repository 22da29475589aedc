"""Station districts with even workloads at the least total distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import haversine_km
from beatline.plans import inputs
from beatline.plans.hotspots import located_cells
from beatline.plans.stations import station_sites

_CLOSER = 1e-9


def cheapest_way(moves: np.ndarray, full: np.ndarray, free: np.ndarray) -> list[int]:
    """Stations from an overloaded to a free one along which passing work on costs least."""
    cost, came_from = np.where(full, 0.0, np.inf), np.full(len(moves), -1)
    for _ in range(len(moves)):
        through = cost[:, None] + moves
        best = through.argmin(axis=0)
        closer = through.min(axis=0) < cost - _CLOSER
        if not closer.any():
            break
        cost = np.where(closer, through.min(axis=0), cost)
        came_from = np.where(closer, best, came_from)
    way = [int(np.where(free, cost, np.inf).argmin())]
    while came_from[way[-1]] >= 0:
        way.append(int(came_from[way[-1]]))
    return way[::-1]


def balance(counts: np.ndarray, km: np.ndarray, limit: int) -> np.ndarray:
    """Incidents of each cell (row) that each station (column) gets, none more than ``limit``.

    Every cell starts at its nearest station. While one has too many, the cheapest
    chain of handovers takes incidents from it to a station with room; each step
    keeps the total distance the smallest possible for the loads reached.
    """
    share = np.zeros(km.shape, dtype=np.int64)
    share[np.arange(len(counts)), km.argmin(axis=1)] = counts
    load = share.sum(axis=0)
    moves, movers = np.full((km.shape[1],) * 2, np.inf), np.zeros((km.shape[1],) * 2, dtype=np.int64)

    def review(station: int) -> None:
        held = np.flatnonzero(share[:, station])
        moves[station] = np.inf
        if len(held):
            extra = km[held] - km[held, station][:, None]
            moves[station], movers[station] = extra.min(axis=0), held[extra.argmin(axis=0)]

    for station in range(km.shape[1]):
        review(station)
    while (load > limit).any():
        way = cheapest_way(moves, load > limit, load < limit)
        steps = [(movers[a, b], a, b) for a, b in zip(way, way[1:])]
        passed = min(load[way[0]] - limit, limit - load[way[-1]], *(share[cell, a] for cell, a, _ in steps))
        for cell, a, b in steps:
            share[cell, a] -= passed
            share[cell, b] += passed
        load[way[0]] -= passed
        load[way[-1]] += passed
        for station in way:
            review(station)
    return share


def balanced_districts(incidents: DataFrame, stations: DataFrame, slack_percent: int = 10) -> DataFrame:
    """How many incidents of each 0.01-degree cell every station should take.

    No station gets more than its even share and ``slack_percent`` on top. Incidents
    are counted per cell and distances measured in Spark; the assignment then works on
    the table of cells and stations, which grows with the area covered only.
    """
    spark = incidents.sparkSession
    schema = "cell_lat int, cell_lon int, station_id int, incident_count long"
    cells = located_cells(incidents).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n"))
    sites = station_sites(stations).where("site_lat IS NOT NULL AND site_lon IS NOT NULL")
    centre = [(F.col(c) + 0.5) / 100 for c in ("cell_lat", "cell_lon")]
    distance = F.struct("station_id", haversine_km(*centre, "site_lat", "site_lon").alias("km"))
    pairs = cells.crossJoin(F.broadcast(sites)).groupBy("cell_lat", "cell_lon", "n").agg(F.sort_array(F.collect_list(distance)).alias("to"))
    rows = pairs.orderBy("cell_lat", "cell_lon").collect()
    if not rows:
        return spark.createDataFrame([], schema)
    counts, km = np.array([r.n for r in rows]), np.array([[t.km for t in r.to] for r in rows])
    limit = -(-int(counts.sum()) * (100 + slack_percent) // (100 * km.shape[1]))
    share = balance(counts, km, limit)
    found = [(rows[i].cell_lat, rows[i].cell_lon, rows[i].to[s].station_id, int(share[i, s])) for i, s in zip(*np.nonzero(share))]
    return spark.createDataFrame(found, schema).groupBy("cell_lat", "cell_lon", "station_id").agg(
        F.sum("incident_count").alias("incident_count")
    )


def balanced_station_districts(spark: SparkSession, base: str) -> DataFrame:
    """Districts that give every police station a similar number of incidents at the least total distance."""
    return balanced_districts(inputs.incidents(spark, base), inputs.stations(spark, base))
