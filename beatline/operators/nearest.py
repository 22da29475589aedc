"""Exact nearest-site search by great-circle distance, keeping ties.

Two strategies give the same rows:

* **Broadcast** (site table no larger than ``max_broadcast_sites`` rows, which
  is checked with a bounded fetch): each point computes one generated distance
  per site place, their ``least(...)`` and the places at that minimum; a
  broadcast hash join attaches the sites there. Points are never shuffled.
* **Grid** (any size): sites and points are keyed by cells, starting at
  ``cell_deg`` degrees. Each round joins the unresolved points with the sites
  in the 3 x 3 cells around them; a point is resolved once its best distance
  is below a proven lower bound for every site outside that square, or once
  the square covers every site. The cell size doubles each round, so dense
  areas resolve on fine cells and sparse ones on coarse cells; each round's
  leftover points are checkpointed to keep lineage short. Points that lie far from
  all sites after ``ROUNDS`` rounds descend from the coarsest cells to the finest,
  keeping only cells that may hold their nearest site, so that they never meet all
  sites of a region.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_sql
from beatline.session import ensure_checkpoint_dir

# Largest site table the broadcast strategy takes. Each point computes a
# distance to every site and the site coordinates become literals of one
# expression, so this bounds work per point and plan size as well as the
# broadcast; larger site tables take the grid search.
DEFAULT_MAX_BROADCAST_SITES = 128

# Rounds of doubling cells before the remaining points search from the top.
ROUNDS = 4


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_lat: str = "site_lat",
    site_lon: str = "site_lon",
    site_cols: list[str] | None = None,
    distance_col: str = "distance_km",
    max_broadcast_sites: int = DEFAULT_MAX_BROADCAST_SITES,
    cell_deg: float = 0.005,
) -> DataFrame:
    """Attach to each point every site at its smallest distance.

    Sites with a NULL coordinate never qualify. Output: every column of
    ``points`` plus ``site_cols`` and ``distance_col``; one row per tied site.
    Points with a NULL coordinate, or with no site at all, drop out.
    """
    site_cols = list(site_cols or [c for c in sites.columns if c not in (site_lat, site_lon)])
    usable = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull()).select(
        site_lat, site_lon, *site_cols
    )
    # One bounded fetch of the coordinates is the size check and, when it
    # passes, the literals of the broadcast strategy.
    head = usable.select(site_lat, site_lon).limit(max_broadcast_sites + 1).collect()
    if len(head) <= max_broadcast_sites:
        coords = sorted({(float(r[0]), float(r[1])) for r in head})
        return _nearest_broadcast(points, usable, coords, point_lat, point_lon, site_lat, site_lon, site_cols, distance_col)
    return _nearest_grid(points, usable, point_lat, point_lon, site_lat, site_lon, site_cols, distance_col, cell_deg)


def _nearest_broadcast(points, sites, coords, point_lat, point_lon, site_lat, site_lon, site_cols, distance_col):
    """Nearest sites for a small site table, without shuffling the points.

    The distinct site coordinates ``coords`` (from at most
    ``max_broadcast_sites`` rows, checked by the caller) become literals: each
    point gets one generated distance column per site place, their
    ``least(...)``, and the indexes of the places at that minimum (ties
    included). A broadcast hash join on the index then attaches the sites
    standing at those places. Every distance is computed once, in generated
    code.
    """
    located = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
    if not coords:
        return _empty_result(points, sites, site_cols, distance_col)
    # Built as SQL text: a handful of calls however many sites there are.
    names = [f"_d{i}" for i in range(len(coords))]
    dists = [
        f"{haversine_sql(f'`{point_lat}`', f'`{point_lon}`', f'{y!r}D', f'{x!r}D')} AS {n}"
        for n, (y, x) in zip(names, coords)
    ]
    best = names[0] if len(names) == 1 else f"least({', '.join(names)})"
    tied = "array_compact(array(" + ", ".join(f"CASE WHEN {n} = _min THEN {i} END" for i, n in enumerate(names)) + "))"
    kept = [f"`{c}`" for c in points.columns]
    scored = located.selectExpr(*kept, *dists).selectExpr(*kept, *names, f"{best} AS _min")
    ties = scored.selectExpr(*kept, "_min", f"explode({tied}) AS _k")
    place_index = F.expr(
        "CASE "
        + " ".join(f"WHEN `{site_lat}` = {y!r}D AND `{site_lon}` = {x!r}D THEN {i}" for i, (y, x) in enumerate(coords))
        + " END"
    )
    indexed = sites.select(place_index.alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in site_cols])
    pairs = ties.join(F.broadcast(indexed), "_k")
    return pairs.select(
        *points.columns, *[F.col(f"_s_{c}").alias(c) for c in site_cols], F.col("_min").alias(distance_col)
    )


def _empty_result(points, sites, site_cols, distance_col):
    return points.limit(0).select(
        *points.columns,
        *[F.lit(None).cast(sites.schema[c].dataType).alias(c) for c in site_cols],
        F.lit(None).cast("double").alias(distance_col),
    )


def _outside_bound_km(plat: Column, plon: Column, lat_lo, lat_hi, lon_lo, lon_hi) -> Column:
    """Lower bound on the distance from a point to any site outside a lat/lon box.

    A site outside differs by at least ``dlat`` in latitude (distance >= R*dlat)
    or by at least ``dlon`` in longitude, whose nearest approach is the
    great-circle distance to that meridian, ``asin(cos(lat) sin(dlon))``, or the
    way over the pole, ``pi/2 - |lat|``, for differences beyond 90 degrees.
    """
    dlat = F.least(plat - lat_lo, lat_hi - plat)
    dlon = F.least(plon - lon_lo, lon_hi - plon, F.lit(180.0) - F.abs(plon))
    lat_bound = F.lit(EARTH_RADIUS_KM) * F.radians(dlat)
    phi = F.radians(plat)
    meridian = F.asin(F.least(F.lit(1.0), F.cos(phi) * F.sin(F.radians(F.least(dlon, F.lit(90.0))))))
    lon_bound = F.lit(EARTH_RADIUS_KM) * F.least(meridian, F.lit(math.pi / 2) - F.abs(phi))
    return F.least(lat_bound, lon_bound)


def _nearest_grid(points, sites, point_lat, point_lon, site_lat, site_lon, site_cols, distance_col, cell_deg):
    """Multi-resolution exact search.

    Round k keys sites by cells of ``cell_deg * 2**k`` degrees and joins each
    unresolved point with the sites of the 3 x 3 cells around it. Dense areas
    resolve on fine cells, sparse ones on coarser cells, so the candidates per
    point stay few at every level. A point is resolved when its best distance
    is below the proven bound for sites outside its square, or when the square
    holds every site's cell.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    box = sites.agg(F.min(site_lat), F.max(site_lat), F.min(site_lon), F.max(site_lon)).first()
    if box is None or box[0] is None:
        return _empty_result(points, sites, site_cols, distance_col)
    lat_min, lat_max, lon_min, lon_max = (float(v) for v in box)
    sites = sites.checkpoint(eager=True)

    # Distinct located points carry the search; rows of `points` join back at the end.
    pending = (
        points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
        .select(F.col(point_lat).alias("_plat"), F.col(point_lon).alias("_plon"))
        .distinct()
        .checkpoint(eager=True)
    )
    resolved_parts = []
    g = float(cell_deg)
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    while not pending.isEmpty():
        if len(resolved_parts) == ROUNDS:
            reach = max(lat_max - lat_min, lon_max - lon_min)
            far = _nearest_from_above(pending, sites, site_lat, site_lon, site_cols, distance_col, float(cell_deg), reach)
            resolved_parts.append(far.checkpoint(eager=True))
            break
        keyed_sites = sites.withColumns({"_ky": F.floor(F.col(site_lat) / g), "_kx": F.floor(F.col(site_lon) / g)})
        cells = pending.withColumns({"_cy": F.floor(F.col("_plat") / g), "_cx": F.floor(F.col("_plon") / g)})
        around = cells.withColumn("_dy", F.explode(offsets)).withColumn("_dx", F.explode(offsets)).withColumns(
            {"_ky": F.col("_cy") + F.col("_dy"), "_kx": F.col("_cx") + F.col("_dx")}
        )
        cand = around.join(keyed_sites, ["_ky", "_kx"]).withColumn(
            "_d", haversine_km("_plat", "_plon", site_lat, site_lon)
        )
        best = cand.groupBy("_plat", "_plon").agg(F.min("_d").alias("_min"))
        covers_all = (
            (F.col("_cy") - 1 <= math.floor(lat_min / g)) & (F.col("_cy") + 1 >= math.floor(lat_max / g))
            & (F.col("_cx") - 1 <= math.floor(lon_min / g)) & (F.col("_cx") + 1 >= math.floor(lon_max / g))
        )
        bound = _outside_bound_km(
            F.col("_plat"), F.col("_plon"),
            (F.col("_cy") - 1) * g, (F.col("_cy") + 2) * g,
            (F.col("_cx") - 1) * g, (F.col("_cx") + 2) * g,
        )
        assessed = (
            cells.join(best, ["_plat", "_plon"], "left")
            .withColumn("_done", covers_all | F.coalesce(F.col("_min") < bound * (1 - 1e-12), F.lit(False)))
            .checkpoint(eager=True)
        )
        done = assessed.where("_done AND _min IS NOT NULL").select("_plat", "_plon", "_min")
        ties = cand.join(done, ["_plat", "_plon"]).where(F.col("_d") == F.col("_min"))
        resolved_parts.append(
            ties.select("_plat", "_plon", *site_cols, F.col("_d").alias(distance_col)).checkpoint(eager=True)
        )
        pending = assessed.where(~F.col("_done")).select("_plat", "_plon")
        g *= 2
    resolved = resolved_parts[0]
    for part in resolved_parts[1:]:
        resolved = resolved.unionByName(part)
    joined = points.join(
        resolved,
        (F.col(point_lat) == F.col("_plat")) & (F.col(point_lon) == F.col("_plon")),
        "inner",
    )
    return joined.select(*points.columns, *site_cols, distance_col)


def _nearest_from_above(pending, sites, site_lat, site_lon, site_cols, distance_col, g, reach):
    """Nearest sites of points far from all of them, by descending a pyramid of cells.

    Every occupied cell has one of its sites as representative. A cell may hold a
    point's nearest site only if its representative is no further away than the
    closest one and the cell's diameter. At most nine cells are at the top, and every cell
    has four below it.
    """
    cell = [F.floor(F.col(c) / g).alias(name) for c, name in ((site_lat, "_y"), (site_lon, "_x"))]
    one = F.min(F.struct(F.col(site_lat).alias("lat"), F.col(site_lon).alias("lon"))).alias("_site")
    finest = sites.groupBy(*cell).agg(one).checkpoint(eager=True)
    by_point = Window.partitionBy("_plat", "_plon")
    top = max(0, math.ceil(math.log2(max(reach, g) / g / 2)))
    kept = None
    for level in range(top, -1, -1):
        up = [F.shiftright(c, level).alias(c) for c in ("_y", "_x")]
        cells = finest.groupBy(*up).agg(F.min("_site").alias("_site"))
        if kept is None:
            met = pending.crossJoin(F.broadcast(cells))
        else:
            above = [F.shiftright(c, 1).alias(f"{c}up") for c in ("_y", "_x")]
            met = kept.withColumnsRenamed({"_y": "_yup", "_x": "_xup"}).join(cells.select("*", *above), ["_yup", "_xup"])
        half_diagonal = min(1.0, math.radians(g * 2**level) / math.sqrt(2))
        diameter = 2 * EARTH_RADIUS_KM * math.asin(half_diagonal)
        far = met.withColumn("_d", haversine_km("_plat", "_plon", "_site.lat", "_site.lon"))
        close = far.withColumn("_min", F.min("_d").over(by_point)).where(F.col("_d") <= F.col("_min") + diameter + 1e-6)
        kept = close.select("_plat", "_plon", "_y", "_x")
    found = kept.join(sites.select("*", *cell), ["_y", "_x"]).withColumn("_d", haversine_km("_plat", "_plon", site_lat, site_lon))
    best = found.withColumn("_min", F.min("_d").over(by_point)).where(F.col("_d") == F.col("_min"))
    return best.select("_plat", "_plon", *site_cols, F.col("_d").alias(distance_col))


def _lon_cell_width(band_col: Column, band_deg: float, radius_km: float) -> Column:
    """Longitude width (degrees) of the cells of a latitude band.

    Wide enough that two points no more than ``radius_km`` apart, both within
    the band or its two neighbours, differ in longitude by at most one width:
    from the haversine formula, ``dlambda <= 2 asin(sin(r / 2R) / cos(phi))``
    with ``phi`` the largest absolute latitude of those three bands.
    """
    edge = F.least(
        F.greatest(F.abs((band_col - 1) * band_deg), F.abs((band_col + 2) * band_deg)), F.lit(90.0)
    )
    arg = F.lit(math.sin(radius_km / (2 * EARTH_RADIUS_KM))) / F.cos(F.radians(edge))
    return F.when((arg >= 1) | (arg <= 0), F.lit(360.0)).otherwise(F.degrees(2 * F.asin(arg)))


def sites_within(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_lat: str = "site_lat",
    site_lon: str = "site_lon",
    site_cols: list[str] | None = None,
    distance_col: str = "distance_km",
) -> DataFrame:
    """Every (point, site) pair no more than ``radius_km`` apart.

    Sites are keyed by a latitude band one radius high and a longitude cell
    whose width depends on the band (see ``_lon_cell_width``). A point probes
    the 3 x 3 neighbouring (band, cell) keys, so it meets only sites that can be
    within the radius, and the exact distance decides. No pair is capped.
    Pairs across the 180th meridian are not searched.
    """
    site_cols = list(site_cols or [c for c in sites.columns if c not in (site_lat, site_lon)])
    band = radius_km / EARTH_RADIUS_KM * 180.0 / math.pi
    s = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
    s = s.withColumn("_band", F.floor(F.col(site_lat) / band))
    s = s.withColumn("_cell", F.floor(F.col(site_lon) / _lon_cell_width(F.col("_band"), band, radius_km)))
    p = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    p = p.withColumn("_band", F.explode(F.transform(steps, lambda d: F.floor(F.col(point_lat) / band) + d)))
    home = F.floor(F.col(point_lon) / _lon_cell_width(F.col("_band"), band, radius_km))
    p = p.withColumn("_cell", F.explode(F.transform(steps, lambda d: home + d)))
    pairs = p.join(s.select("_band", "_cell", site_lat, site_lon, *site_cols), ["_band", "_cell"]).withColumn(
        distance_col, haversine_km(point_lat, point_lon, site_lat, site_lon)
    )
    return pairs.where(F.col(distance_col) <= radius_km).select(*points.columns, *site_cols, distance_col)
