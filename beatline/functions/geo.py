"""Great-circle distances in kilometres, as double-precision expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used by every distance in the analyses.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance: ``2R atan2(sqrt(a), sqrt(1 - a))``.

    ``a = sin^2(dphi / 2) + cos(phi1) cos(phi2) sin^2(dlambda / 2)``. Any NULL
    coordinate gives NULL; identical points give exactly 0.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    l1, l2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    return F.lit(2 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = EARTH_RADIUS_KM) -> str:
    """The haversine distance as Spark SQL text over column names or literals.

    Same formula and operation order as :func:`haversine_km`, so both give
    bit-identical doubles; used to build one expression over many sites.
    """
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"({float(2 * radius)!r}D * atan2(sqrt({a}), sqrt(1.0D - {a})))"


def cosine_law_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Spherical law of cosines, with the ``acos`` argument clamped to [-1, 1].

    The clamp uses ``when`` so that a NULL argument stays NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    x = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
    clamped = F.when(x > 1, F.lit(1.0)).when(x < -1, F.lit(-1.0)).otherwise(x)
    return F.lit(radius) * F.acos(clamped)


def axes_km(lat="lat", lon="lon") -> list[Column]:
    """Kilometres from the Earth's centre along three axes.

    Along each of them two points are no further apart than on the ground, so a
    grid over the axes finds neighbours everywhere, poles and date line included.
    """
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    return [EARTH_RADIUS_KM * x for x in (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))]


def is_located(lat="lat", lon="lon") -> Column:
    """Both coordinates known: non-NULL and non-zero (0 marks an unknown place).

    Written as plain comparisons joined by AND (never NULL, since FALSE AND
    NULL is FALSE) so that Parquet scans receive them as pushed filters.
    """
    la, lo = _col(lat), _col(lon)
    return la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0)
