"""The nearest hospital with free ICU beds, found through a grid of cells around the sphere.

Locations become points in space, and space is cut into cubes. All points
within one cube's width of a place lie in its own cube or the 26 around it. So
a search looks there first, and only where it finds nothing near enough goes on
with cubes four times as wide. A cube knows no date line and no poles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import nan_to_null
from wardline.schemas import TOTAL_ICU_BEDS, USED_ICU_BEDS
from wardline.session import checkpoint_root

EARTH_KM = 6371.0
# Widths of the cubes, for a sphere of radius 1: from about 12 km up to its whole diameter.
CUBE_WIDTHS = tuple(2.0**k for k in range(-9, 2, 2))
_POINT = r"^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$"


def located(geo: DataFrame) -> DataFrame:
    """Hospitals with a `POINT (lon lat)` location: longitude and latitude in radians, and the point x, y, z."""
    lon, lat = (F.radians(F.regexp_extract("geocode", _POINT, k).try_cast("double")) for k in (1, 2))
    placed = geo.select("hospital_pk", lon.alias("lon"), lat.alias("lat")).where("lon is not null and lat is not null")
    return placed.withColumns({"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")})


def icu_state(weekly: DataFrame) -> DataFrame:
    """Hospitals whose ICU was full (`full` true) or had free beds (false) in all their rows of a week; others are left out."""
    total, used = nan_to_null(TOTAL_ICU_BEDS), nan_to_null(USED_ICU_BEDS)
    rows = weekly.select("collection_week", "hospital_pk", F.when(total > 0, used >= total).alias("full"))
    agreed = rows.groupBy("collection_week", "hospital_pk").agg(F.min("full").alias("full"), F.max("full").alias("any_full"))
    return agreed.where("full = any_full").drop("any_full")


def _cell(width: float, shift: tuple[int, int, int] = (0, 0, 0)) -> F.Column:
    return F.struct(*((F.floor(F.col(c) / width) + s).alias(c) for c, s in zip("xyz", shift)))


def _distance_km() -> F.Column:
    """Great-circle distance between (lat, lon) and (free_lat, free_lon), by the haversine formula."""
    half = F.pow(F.sin((F.col("free_lat") - F.col("lat")) / 2), 2)
    half += F.cos("lat") * F.cos("free_lat") * F.pow(F.sin((F.col("free_lon") - F.col("lon")) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_free_icu(weekly: DataFrame, geo: DataFrame) -> DataFrame:
    """For each week and hospital with a full ICU, the nearest hospital with free ICU beds, and how far it is.

    Ties go to the smaller key. Hospitals without a location take no part. In a
    week without any free hospital, nearest_pk and distance_km are null.
    """
    checkpoint_root(weekly.sparkSession)
    placed = icu_state(weekly).join(located(geo), "hospital_pk").checkpoint()
    free = placed.where("not full").select(
        "collection_week", F.col("hospital_pk").alias("nearest_pk"), F.col("lat").alias("free_lat"), F.col("lon").alias("free_lon"), "x", "y", "z"
    )
    searching = placed.where("full").drop("full")
    around = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    found = []
    for width in CUBE_WIDTHS:
        near = searching.withColumn("cell", F.explode(F.array(*(_cell(width, shift) for shift in around))))
        pairs = near.drop("x", "y", "z").join(free.withColumn("cell", _cell(width)).drop("x", "y", "z"), ["collection_week", "cell"])
        best = pairs.groupBy("collection_week", "hospital_pk").agg(F.min(F.struct(_distance_km().alias("distance_km"), "nearest_pk")).alias("best"))
        # A straight line of one width spans this distance on the ground. Whatever is nearer lies in the cells searched.
        sure = 2 * EARTH_KM * F.asin(F.lit(width / 2)) * (1 - 1e-9) if width < 2 else F.lit(float("inf"))
        best = best.where(F.col("best.distance_km") <= sure).select("collection_week", "hospital_pk", "best.*").checkpoint()
        found.append(best)
        searching = searching.join(best, ["collection_week", "hospital_pk"], "left_anti")
    nearest = reduce(DataFrame.unionByName, found)
    full = placed.where("full").select("collection_week", "hospital_pk")
    return full.join(nearest, ["collection_week", "hospital_pk"], "left").select("collection_week", "hospital_pk", "nearest_pk", "distance_km")
