"""Places within a distance of each other, and a choice of sites that reach as many as possible.

Places lie on a sphere.  A cube grid through the sphere, as wide as the distance looked for, brings every pair of near
places into the same or neighbouring cubes, at the poles and at the date line as anywhere else.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.session import cut_lineage

EARTH_KM = 6371.0
CUBES = 2**15  # more than the cubes along one side of the grid
MOVES = [i + j * CUBES + k * CUBES**2 for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def sphere_point(lon: Column, lat: Column) -> Column:
    """Position in km from the centre of the earth."""
    lon, lat = F.radians(lon), F.radians(lat)
    return F.struct((EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_KM * F.sin(lat)).alias("z"))


def straight_km(radius_km: float) -> float:
    """Length of the straight line between two places that are ``radius_km`` apart along the sphere."""
    return 2 * EARTH_KM * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)


def within(a: Column, b: Column, radius_km: float) -> Column:
    """Whether two positions are at most ``radius_km`` apart along the sphere."""
    return sum((a[c] - b[c]) * (a[c] - b[c]) for c in "xyz") <= straight_km(radius_km) ** 2


def with_cube(places: DataFrame, radius_km: float) -> DataFrame:
    """``places`` with their position ``at`` and the number of their ``cube``; numbers of neighbours differ by those of ``MOVES``."""
    side = max(straight_km(radius_km), 1.0)
    places = places.withColumn("at", sphere_point(F.col("lon"), F.col("lat")))
    return places.withColumn("cube", sum(F.floor(F.col("at")[c] / side) * F.lit(CUBES**i) for i, c in enumerate("xyz")))


def reach(sources: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """``lon``, ``lat`` and ``reached`` of places near a source: the summed ``n`` of the sources within the radius."""
    near = sources.select(F.col("at").alias("source_at"), "n", "cube", F.explode(F.lit(MOVES)).alias("move"))
    near = near.select("source_at", "n", (F.col("cube") + F.col("move")).alias("cube"))
    return (places.select("lon", "lat", "at", "cube").join(near, "cube").where(within(F.col("at"), F.col("source_at"), radius_km))
            .groupBy("lon", "lat").agg(F.sum("n").alias("reached")))


def choose_sites(locations: DataFrame, sites: int, radius_km: float) -> list[tuple]:
    """(site number, lon, lat, newly covered, covered) of up to ``sites`` places, chosen one after another.

    ``locations`` has a row per thing to reach, with ``lon`` and ``lat``.  Each turn takes the place that reaches
    most of what no earlier site does; ties go to the smallest lon, then lat.  What every place reaches is worked
    out once; after each turn only what the new site covers is taken off, so no pair of places is looked at again.
    """
    places = cut_lineage(with_cube(locations.groupBy("lon", "lat").agg(F.count("*").alias("n")), radius_km))
    reached = [cut_lineage(reach(places, places, radius_km))]  # then, per site, what it takes off
    chosen, covered, done = [], 0, F.lit(False)
    while len(chosen) < sites:
        left = reduce(DataFrame.unionByName, reached).groupBy("lon", "lat").agg(F.sum("reached").alias("reached"))
        best = left.orderBy(F.desc("reached"), "lon", "lat").first()
        if best is None or not best["reached"]:
            break
        covered += best["reached"]
        chosen.append((len(chosen) + 1, best["lon"], best["lat"], best["reached"], covered))
        new = within(F.col("at"), sphere_point(F.lit(best["lon"]), F.lit(best["lat"])), radius_km)
        lost = reach(places.where(new & ~done), places, radius_km)
        reached.append(cut_lineage(lost.select("lon", "lat", (-F.col("reached")).alias("reached"))))
        done = done | new
    return chosen
