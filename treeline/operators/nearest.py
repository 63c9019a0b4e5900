"""The nearest other airports of every airport, over the whole globe.

Places are points of the unit sphere, and space is cut into cubes, so neither the poles nor
the 180th meridian is a border.  Each round has a reach, and a cube is six times as wide: every airport
goes to its cube, and every possible neighbour to the cubes within reach of it, mostly one or
two.  An airport with enough neighbours within reach is done, as all of them were seen; the others go on with
twice the reach.  The first reach leaves few places in the fullest cube.  Airports that are left over
lie far apart, so only few of them meet a crowded cube later.

At one place only the least ids can be among the nearest, and they are the answer for all further ids there,
so a crowd of records at the same place does not multiply.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.plans.sizing import DEFAULT_BROADCAST_ROWS, materialize

EARTH_RADIUS_KM = 6371.0088
# Places in the fullest cube of the first round.
MAX_IN_CUBE = 500
# Edge length of a cube, in reaches.
CUBE_REACHES = 6
# The first reach is no shorter than this, about 60 m; no two points are further apart than the diameter.
LEAST_REACH = 1e-5
DIAMETER = 2.0
PLACE = ("lat", "lon")
POINT = ("x", "y", "z")
CUBE = tuple(f"cube_{c}" for c in POINT)
NEIGHBOURS = "array<struct<angle: double, nearest_id: bigint>>"


def _with_point(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(point: str, reach: float, aside: float = 0.0) -> Column:
    """The cube's number along one axis, of the point moved ``aside``."""
    return F.floor((F.col(point) + aside) / (CUBE_REACHES * reach)).cast("int")


def _angle(a: str, b: str) -> Column:
    """The angle between two points, exact for near and for opposite ones."""
    p, q = [F.col(f"{a}.{c}") for c in POINT], [F.col(f"{b}.{c}") for c in POINT]
    cross = [p[i] * q[j] - p[j] * q[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    return F.atan2(F.sqrt(sum(c * c for c in cross)), sum(c * d for c, d in zip(p, q, strict=True)))


def _first_reach(targets: DataFrame) -> float:
    """A reach whose fullest cube holds few places; evenly spread places would need no second try."""
    points = _with_point(targets)
    reach = math.sqrt(4 * math.pi * MAX_IN_CUBE / max(targets.count(), 1)) / CUBE_REACHES
    while reach > LEAST_REACH:
        cubes = points.groupBy(*[_cube(c, reach) for c in POINT]).count()
        fullest = cubes.agg(F.max("count")).first()[0] or 0
        if fullest <= MAX_IN_CUBE:
            break
        reach *= min(0.8, math.sqrt(MAX_IN_CUBE / fullest))
    return max(reach, LEAST_REACH)


def _by_place(airports: DataFrame, k: int) -> DataFrame:
    """(id, lat, lon, is_target, near): each id's places, and its neighbours where a crowd at the place has them all."""
    lat, lon = F.col("latitude_deg").cast("double"), F.col("longitude_deg").cast("double")
    rows = airports.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        "id", lat.alias("lat"), lon.alias("lon"), (~F.col("type").eqNullSafe("closed")).alias("open")
    )
    ids = rows.repartition(*PLACE).groupBy(*PLACE, "id").agg(F.max("open").alias("open"))
    # One more than k, as an airport is no neighbour of its own.
    here = Window.partitionBy(*PLACE).orderBy(F.desc("open"), "id")
    least = [F.nth_value(F.when(F.col("open"), F.col("id")), n + 1).over(here) for n in range(k + 1)]
    ranked = ids.select("*", F.row_number().over(here).alias("pos"), F.array(*least).alias("least"))
    further = (F.col("pos") > k + 1) & F.col("least")[k].isNotNull()
    near = F.transform(F.slice("least", 1, k), lambda i: F.struct(F.lit(0.0).alias("angle"), i.alias("nearest_id")))
    return ranked.select(
        "id", *PLACE, (F.col("open") & (F.col("pos") <= k + 1)).alias("is_target"), F.when(further, near).cast(NEIGHBOURS).alias("near")
    )


def _for_cubes_near(targets: DataFrame, reach: float) -> DataFrame:
    """(nearest_id, lat, lon, cube_x, cube_y, cube_z): each possible neighbour for every cube within reach of it."""
    held = _with_point(targets)
    for c in POINT:
        held = held.withColumn(f"cube_{c}", F.explode(F.sequence(_cube(c, reach, -reach), _cube(c, reach, reach))))
    return held.select("nearest_id", *PLACE, *CUBE)


def _within_reach(waiting: DataFrame, targets: DataFrame, reach: float, k: int) -> DataFrame:
    """(id, lat, lon, near): up to k nearest other ids of each waiting airport, none beyond the reach left out."""
    asking = _with_point(waiting).select("id", *PLACE, *[_cube(c, reach).alias(f"cube_{c}") for c in POINT])
    held = _for_cubes_near(targets, reach)
    if waiting.count() <= DEFAULT_BROADCAST_ROWS:
        held = held.join(F.broadcast(asking.select(*CUBE).distinct()), list(CUBE), "left_semi")
    # Points are computed again behind the shuffle, which then carries places only.
    a = _with_point(asking.repartition(*CUBE)).alias("a")
    t = _with_point(held.repartition(*CUBE)).alias("t")
    apart = sum((F.col(f"a.{c}") - F.col(f"t.{c}")) * (F.col(f"a.{c}") - F.col(f"t.{c}")) for c in POINT)
    on = [F.col(f"a.{c}") == F.col(f"t.{c}") for c in CUBE] + [F.col("id") != F.col("nearest_id"), apart <= reach * reach]
    neighbour = F.when(F.col("nearest_id").isNotNull(), F.struct(_angle("a", "t").alias("angle"), "nearest_id"))
    pairs = a.join(t, on, "left").select(*[F.col(f"a.{c}").alias(c) for c in (*CUBE, "id", *PLACE)], neighbour.alias("n"))
    # An airport is in one cube, so its neighbours are already together.
    found = pairs.groupBy(*CUBE, "id", *PLACE).agg(F.array_sort(F.collect_list("n")).alias("all"))
    ids = F.col("all.nearest_id")
    # The first mention of an id with several positions is the nearest one.
    near = F.transform(F.slice(F.array_distinct(ids), 1, k), lambda i: F.col("all")[(F.array_position(ids, i) - 1).cast("int")])
    return found.select("id", *PLACE, near.cast(NEIGHBOURS).alias("near"))


def nearest_airports(airports: DataFrame, k: int = 3) -> DataFrame:
    """(id, pos, nearest_id, distance_km): the k nearest other ids with an open airport, ties by id.

    Rows without a valid position are left out; a closed airport has neighbours but is none; between
    ids with several positions the smallest distance counts.
    """
    placed = materialize(_by_place(airports, k))
    targets = placed.where("is_target").select(F.col("id").alias("nearest_id"), *PLACE)
    settled = placed.where("near is not null").select("id", "near")
    waiting = placed.where("near is null").select("id", *PLACE)
    reach = _first_reach(targets)
    while not waiting.isEmpty():
        found = materialize(_within_reach(waiting, targets, reach, k))
        done = F.lit(reach > DIAMETER) | (F.size("near") == k)
        settled = settled.unionByName(found.where(done).select("id", "near"))
        waiting = found.where(~done).select("id", *PLACE)
        reach *= 2
    each = settled.repartition("id").select("id", F.explode("near").alias("n")).select("id", "n.*")
    per_pair = each.groupBy("id", "nearest_id").agg(F.min("angle").alias("angle"))
    by_distance = Window.partitionBy("id").orderBy("angle", "nearest_id")
    nearest = per_pair.withColumn("pos", F.row_number().over(by_distance)).where(F.col("pos") <= k)
    return nearest.select("id", "pos", "nearest_id", (F.col("angle") * EARTH_RADIUS_KM).alias("distance_km"))
