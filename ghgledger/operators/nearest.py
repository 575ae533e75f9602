"""The nearest site of every place on a sphere, without comparing each place with each site.

Positions are whole minutes of arc, and the globe is divided into areas of 128 by 128 minutes.
For each area with places the distance of one site is known, which bounds how far away the
nearest site of any of its places can be.  Only the sites within that bound go to the area, and
are searched there.  An area holds at most 16,384 positions, however long the tables are.
Distances are those of points in space, in units of the radius, until the last step turns them
into arcs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.session import cut_lineage

EARTH_RADIUS_KM = 6371.0
AREA_MINUTES = 128
_RADIANS = math.pi / (180 * 60)
#: Coordinates are shifted by these minutes, so that areas count from zero.
_SOUTH_POLE, _WEST_END = 90 * 60, 180 * 60
#: For rounding.
_LITTLE = 1e-12


def _point(lat: Column, lon: Column) -> list[Column]:
    """A position in minutes as a point on the unit sphere."""
    lat, lon = lat * _RADIANS, lon * _RADIANS
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _area() -> Column:
    row, column = (F.floor((F.col(c) + shift) / AREA_MINUTES) for c, shift in (("lat", _SOUTH_POLE), ("lon", _WEST_END)))
    return (row * 65536 + column).cast("int")


def _distance(a: str, b: str) -> Column:
    x, y, z = (F.col(f"{a}.{c}") - F.col(f"{b}.{c}") for c in "xyz")
    return F.sqrt(x * x + y * y + z * z)


def _extent(positions: DataFrame, *more: Column) -> DataFrame:
    """For each area the ``middle`` of its positions and their ``reach``, the largest distance from it."""
    box = positions.groupBy("area").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("lat", "lon")), *more)
    middle = F.struct(*_point((F.col("min_lat") + F.col("max_lat")) / 2, (F.col("min_lon") + F.col("max_lon")) / 2))
    reach = F.hypot(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon")) / 2 * _RADIANS + _LITTLE
    return box.select("area", middle.alias("middle"), reach.alias("reach"), *box.columns[5:])


def closest_rows(places: np.ndarray, sites: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point of ``places`` the row of the closest of ``sites`` (the first of equals) and its squared distance.

    Places are halved until few pairs are left; each half keeps the sites that can be closest to one of its places.
    """
    row, square = np.empty(len(places), int), np.empty(len(places))
    todo = [(np.arange(len(places)), np.arange(len(sites)))]
    while todo:
        own, near = todo.pop()
        if len(own) == 1 or len(own) * len(near) <= 20_000:
            x, y, z = (places[own, k, None] - sites[near, k] for k in range(3))
            squares = x * x + y * y + z * z
            best = squares.argmin(axis=1)
            row[own], square[own] = near[best], squares[np.arange(len(own)), best]
            continue
        widest = np.ptp(places[own], axis=0).argmax()
        for half in np.array_split(own[places[own, widest].argsort()], 2):
            middle = places[half].mean(axis=0)
            reach = np.sqrt(((places[half] - middle) ** 2).sum(axis=1).max())
            away = np.sqrt(((sites[near] - middle) ** 2).sum(axis=1))
            todo.append((half, near[away <= away.min() + 2 * reach + _LITTLE]))
    return row, square


def _search(places: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
    """The nearest site of each place of one area."""
    if places.empty or sites.empty:
        return pd.DataFrame()
    sites = sites.sort_values("id")
    row, square = closest_rows(places[["x", "y", "z"]].to_numpy(), sites[["x", "y", "z"]].to_numpy())
    return pd.DataFrame({"lat": places["lat"], "lon": places["lon"], "nearest_id": sites["id"].to_numpy()[row], "square": square})


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """For each distinct position of ``places`` the nearest of ``sites``.

    Both have ``lat`` and ``lon`` in minutes (int, not null), sites also an ``id``.  Returns
    ``lat``, ``lon``, ``nearest_id`` and ``distance_km``; no rows if there are no sites.  Of
    sites at one position the smallest id is named.
    """
    # An area takes little space but much work, so partitions are not to be merged.
    spread = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sites = cut_lineage(sites.groupBy("lat", "lon").agg(F.min("id").alias("id")).withColumn("area", _area()))
    places = cut_lineage(places.select("lat", "lon").distinct().withColumn("area", _area()))
    off_middle = sum(F.abs(F.pmod(F.col(c) + shift, F.lit(AREA_MINUTES)) - AREA_MINUTES // 2)
                     for c, shift in (("lat", _SOUTH_POLE), ("lon", _WEST_END)))
    one = F.min_by(F.struct(*_point(F.col("lat"), F.col("lon"))), off_middle).alias("one")
    # The whole globe has 14,365 areas.
    held = F.broadcast(cut_lineage(_extent(sites, one)).select(
        F.col("area").alias("from"), F.col("middle").alias("there"), F.col("reach").alias("width"), "one"))
    wanted = cut_lineage(_extent(places).repartition(spread, "area"))
    bound = (wanted.crossJoin(held).groupBy("area", "middle", "reach").agg(F.min(_distance("middle", "one")).alias("known"))
             .select("area", "middle", (F.col("known") + 2 * F.col("reach") + _LITTLE).alias("bound")))
    sources = bound.join(held, _distance("middle", "there") <= F.col("bound") + F.col("width")).select(
        "area", "middle", "bound", "from").repartition(spread, "from")
    near = (sites.select(F.col("area").alias("from"), "id", F.struct(*_point(F.col("lat"), F.col("lon"))).alias("site"))
            .join(sources, "from").where(_distance("middle", "site") <= F.col("bound"))
            .select(F.col("area").alias("to"), "id", "site.*"))
    own = places.select("area", "lat", "lon", *_point(F.col("lat"), F.col("lon"))).repartition(spread, "area")
    best = own.groupBy("area").cogroup(near.groupBy("to")).applyInPandas(
        _search, "lat int, lon int, nearest_id string, square double")
    arc = 2 * F.asin(F.least(F.sqrt("square") / 2, F.lit(1.0)))
    return best.select("lat", "lon", "nearest_id", (arc * EARTH_RADIUS_KM).alias("distance_km"))
