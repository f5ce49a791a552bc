"""Nearest neighbours on the globe, exact and without comparing all pairs.

Places are cut into leaves of near ones by planes through the globe.  Each place is first
compared within its leaf, which bounds how far its nearest can be, and then in every leaf
that this distance reaches.  Members at the same place share one search, so that a place
with very many members costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.common import written

EARTH_KM = 6371.0
# Places that the planes are chosen from; more only make the leaves more even.
SAMPLE = 50_000
# Distances worked out at a time.
TILE = 1 << 21


def directions(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Places as points of the unit sphere, one row for each."""
    across, along = np.radians(latitude), np.radians(longitude)
    return np.stack((np.cos(across) * np.cos(along), np.cos(across) * np.sin(along), np.sin(across)), axis=1)


def plant(points: np.ndarray, most: float, first: int = 0) -> tuple:
    """A tree of planes that cuts ``points`` into leaves of at most ``most``.

    An inner node is (axis, cut, low side, high side, leaves), a leaf is its number.
    """
    axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
    cut = float(np.median(points[:, axis])) if len(points) else 0.0
    low = points[:, axis] < cut
    if len(points) <= max(1, most) or not low.any():
        return (None, first, None, None, 1)
    left = plant(points[low], most, first)
    right = plant(points[~low], most, first + left[4])
    return (axis, cut, left, right, left[4] + right[4])


def reached(tree: tuple, points: np.ndarray, radius: np.ndarray, rows: np.ndarray | None = None
            ) -> Iterator[tuple[np.ndarray, int]]:
    """For each leaf the rows of ``points`` that have a part of it within their ``radius``."""
    rows = np.arange(len(points)) if rows is None else rows
    axis, cut, left, right, _ = tree
    if not len(rows):
        return
    if axis is None:
        yield rows, cut
        return
    ahead = points[rows, axis] - cut
    yield from reached(left, points, radius, rows[ahead - radius[rows] < 0])
    yield from reached(right, points, radius, rows[ahead + radius[rows] >= 0])


def haversines(latitude: np.ndarray, longitude: np.ndarray, to: tuple[np.ndarray, np.ndarray]
               ) -> Iterator[tuple[int, np.ndarray]]:
    """The squared half chord from each place to all others, some rows at a time; exact also for near places."""
    across, along = np.radians(latitude)[:, None], np.radians(longitude)[:, None]
    to_across, to_along = np.radians(to[0]), np.radians(to[1])
    step = max(1, TILE // max(1, len(to_across)))
    for start in range(0, len(across), step):
        a, b = across[start:start + step], along[start:start + step]
        yield start, (np.sin((a - to_across) / 2) ** 2
                      + np.cos(a) * np.cos(to_across) * np.sin((b - to_along) / 2) ** 2)


def _places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["latitude"].to_numpy(), table["longitude"].to_numpy()


def nearest(members: DataFrame, id_col: str, k: int = 10, leaf_places: int = 2000) -> DataFrame:
    """``(id_col, rank, nearby_id, distance_km)``: the ``k`` members nearest to each, by great-circle distance.

    ``members`` has unique ids, ``latitude`` and ``longitude`` in degrees; rows without a valid
    place are left out.  Equal distances go to the smaller id.  A task compares the places
    of a leaf, about ``leaf_places``, with those that reach into it.
    """
    # A place has one name: both sides of the 180th meridian, any longitude at a pole, and no negative zero.
    pole = F.abs("latitude") == 90
    valid = members.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        F.col(id_col).alias("id"), (F.col("latitude") + F.lit(0.0)).alias("latitude"),
        F.when(pole, 0.0).when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude") + F.lit(0.0)).alias("longitude"))
    place = ["latitude", "longitude"]
    first = Window.partitionBy(*place).orderBy("id")
    places = written(valid.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k + 1)
                     .groupBy(*place).agg(F.collect_list("id").alias("ids")), "places")
    total = places.count()
    chosen = places.select(*place).orderBy(F.xxhash64(*place)).limit(SAMPLE).toArrow()
    tree = plant(directions(*_places(chosen)), leaf_places * min(1.0, SAMPLE / max(1, total)))

    def leaf(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        result = np.zeros(len(latitudes), np.int64)
        points = directions(latitudes.to_numpy(), longitudes.to_numpy())
        for rows, number in reached(tree, points, np.zeros(len(points))):
            result[rows] = number
        return pa.array(result)

    def visits(group: pa.Table) -> pa.Table:
        """Each place of a leaf with every leaf where its nearest may be."""
        latitude, longitude = _places(group)
        radius = np.full(len(latitude), 3.0)
        if len(latitude) > k:
            for start, squares in haversines(latitude, longitude, (latitude, longitude)):
                farthest = np.partition(squares, k, axis=1)[:, k]
                radius[start:start + len(squares)] = 2 * np.sqrt(farthest) * (1 + 1e-9) + 1e-12
        found = list(reached(tree, directions(latitude, longitude), radius))
        rows = np.concatenate([r for r, _ in found])
        return pa.table({"leaf": np.repeat([n for _, n in found], [len(r) for r, _ in found]),
                         "latitude": latitude[rows], "longitude": longitude[rows]})

    def compare(there: pa.Table, visitors: pa.Table) -> pa.Table:
        """The nearest places of a leaf for each visitor, with all that are equally near as the last."""
        latitude, longitude = _places(visitors)
        to, parts = _places(there), []
        for start, squares in haversines(latitude, longitude, to):
            last = np.partition(squares, k, axis=1)[:, k] if len(to[0]) > k else np.full(len(squares), np.inf)
            row, column = np.nonzero(squares <= last[:, None])
            parts.append((row + start, column, squares[row, column]))
        row, column, square = (np.concatenate(p) for p in zip(*parts)) if parts else (np.empty(0, int),) * 3
        return pa.table({"latitude": latitude[row], "longitude": longitude[row], "near_latitude": to[0][column],
                         "near_longitude": to[1][column], "square": square.astype(float)})

    placed = written(places.select(*place, F.arrow_udf(leaf, "bigint")(*place).alias("leaf")), "leaves")
    visitors = placed.groupBy("leaf").applyInArrow(visits, "leaf bigint, latitude double, longitude double")
    near = placed.groupBy("leaf").cogroup(visitors.groupBy("leaf")).applyInArrow(
        compare, "latitude double, longitude double, near_latitude double, near_longitude double, square double")
    distance = F.asin(F.least(F.sqrt("square"), F.lit(1.0))) * (2 * EARTH_KM)
    by_place = Window.partitionBy(*place).orderBy("distance_km", "nearby_id")
    offered = (near.join(places.toDF("near_latitude", "near_longitude", "ids"), ["near_latitude", "near_longitude"])
               .select(*place, distance.alias("distance_km"), F.explode("ids").alias("nearby_id"))
               .withColumn("_r", F.row_number().over(by_place)).where(F.col("_r") <= k + 1)
               .groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("distance_km", "nearby_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["nearby_id"] != F.col("id")), 1, k)
    return (valid.join(offered, place).select("id", F.posexplode(others).alias("at", "x"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("rank"), "x.nearby_id", "x.distance_km"))
