"""Nearest neighbours on a sphere.

Places are points in space, so the date line and the poles need no special care.
Space is cut into cubes of many sizes. Each place takes the smallest cube around it
that holds enough others: its neighbours can't be farther away than that cube is
wide, so they lie in the cubes of twice the size at and around its own. Places in
dense regions thus look at small cubes, remote ones at large cubes, and one join
serves them all. Few places look at a large cube, since most of those in it have
found enough neighbours in smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
#: Sizes of cubes, each half the one before; the smallest is 24 m wide on the earth.
LEVELS = 20
#: Edge of the largest cube, in radii; it holds the whole sphere.
WHOLE = 4.0


def great_circle_metres(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance over the earth's surface in whole metres, by the haversine formula."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    share = half(a - b) + F.cos(a) * F.cos(b) * half(F.radians(longitude - other_longitude))
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(share, F.lit(1.0))))).cast("long")


def _cube(axis: str, level: Column) -> Column:
    return F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level) / WHOLE)


def nearest_places(places: DataFrame, count: int, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Each place with the `count` others nearest to it: `place`, `neighbour` (structs of the input's columns), `metres` and `rank`.

    Ties go to the smaller latitude, then longitude. With no more than `count`
    others, all of them are neighbours; a lone place has no row. Places must differ
    in their coordinates, which are degrees and never null.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    points = places.select(
        F.struct(*places.columns).alias("place"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(-1), F.lit(LEVELS))))
    cubes = levels.select("place", "x", "y", "z", "level", *[_cube(a, F.col("level")).alias(f"c{a}") for a in "xyz"])
    cube = ["level", "cx", "cy", "cz"]
    crowded = cubes.groupBy(*cube).agg(F.count(F.lit(1)).alias("held")).where((F.col("held") > count) & (F.col("level") >= 0))
    own = cubes.join(crowded, cube, "left_semi").groupBy("place").agg(F.max("level").alias("own"))
    asking = points.join(own, "place", "left").withColumn("level", F.coalesce("own", F.lit(0)) - 1)
    around = lambda axis: F.explode(F.sequence(_cube(axis, F.col("level")) - 1, _cube(axis, F.col("level")) + 1)).alias(f"c{axis}")
    for axis in "xyz":
        asking = asking.select("*", around(axis))
    asking = asking.select(F.col("place").alias("asks"), F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("z").alias("az"), *cube)
    apart = sum((F.pow(F.col(a) - F.col(f"a{a}"), 2) for a in "xyz"), F.lit(0.0))
    # A cube's diagonal, and a little for rounding; all places count where not even the largest cube is crowded.
    reach = F.when(F.col("level") < 0, F.lit(5.0)).otherwise(F.pow(WHOLE / F.pow(F.lit(2.0), F.col("level") + 1), 2) * 3.5)
    near = asking.join(cubes, cube).where((apart <= reach) & (F.col("asks") != F.col("place")))
    part = lambda side, name: F.col(f"{side}.{name}")
    metres = great_circle_metres(part("asks", latitude), part("asks", longitude), part("place", latitude), part("place", longitude))
    found = near.select(F.col("asks").alias("place"), F.col("place").alias("neighbour"), metres.alias("metres"))
    nearest = Window.partitionBy("place").orderBy("metres", f"neighbour.{latitude}", f"neighbour.{longitude}")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
