"""Coverage of the region around each place in the news."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.sources.storage import cut_lineage

EARTH_KM = 6371.0
PLACE = ["place", "latitude", "longitude"]


def _cells(radius_km: float) -> tuple[Column, Column]:
    """A place's own cell, and all cells that hold places within the radius.

    The cells are cubes around a globe of radius 1, as wide as the straight line through it
    between places ``radius_km`` apart. So neither the date line nor the poles are special.
    """
    width = 2 * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9) or 1e-9
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    at = [F.floor(c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.struct(*at), F.array(*(F.struct(*(c + d for c, d in zip(at, step))) for step in steps))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two places with ``latitude`` and ``longitude``."""
    angle = lambda side, name: F.radians(F.col(f"{side}.{name}").cast("double"))
    lat_a, lat_b = angle(a, "latitude"), angle(b, "latitude")
    north, east = F.sin((lat_a - lat_b) / 2), F.sin((angle(a, "longitude") - angle(b, "longitude")) / 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(north * north + F.cos(lat_a) * F.cos(lat_b) * east * east)))


def nearby_news(articles: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Articles that mention each place, and those that mention it or a place within the radius.

    Articles with the same places are counted together first. Each such set of places then
    adds its count once to every place that one of them is near to.
    """
    located = F.expr(
        "filter(V2Locations, l -> l.LocationLatitude BETWEEN -90 AND 90 AND l.LocationLongitude BETWEEN -180 AND 180"
        " AND NOT (l.LocationLatitude = 0 AND l.LocationLongitude = 0))"
    )
    places = F.transform(located, lambda l: F.struct(l["FullName"].alias("place"), l["LocationLatitude"].alias("latitude"), l["LocationLongitude"].alias("longitude")))
    sets = cut_lineage(
        articles.select(F.array_sort(F.array_distinct(places)).alias("places")).where("size(places) > 0")
        .groupBy("places").agg(F.count("*").alias("articles")).withColumn("id", F.monotonically_increasing_id())
    )
    mentions = sets.select("id", "articles", F.explode("places").alias("p"))
    own = cut_lineage(mentions.groupBy("p").agg(F.sum("articles").alias("articles")).select("p.*", "articles"))
    cell, around = _cells(radius_km)
    here = own.select(F.struct(*PLACE).alias("a"), cell.alias("cell"))
    there = own.select(F.struct(*PLACE).alias("b"), F.explode(around).alias("cell"))
    near = cut_lineage(here.join(there, "cell").where(distance_km("a", "b") <= radius_km).select("a", "b"))
    reached = mentions.join(near, F.col("p").eqNullSafe(F.col("a"))).select("b", "id", "articles").distinct()
    coverage = reached.groupBy("b").agg(F.sum("articles").alias("nearby_articles"))
    others = near.groupBy("b").agg((F.count("*") - 1).alias("nearby_places"))
    same = F.struct(*PLACE)
    joined = own.withColumn("p", same).join(others.withColumnRenamed("b", "p"), "p").join(coverage.withColumnRenamed("b", "p"), "p")
    return joined.select(*PLACE, "articles", "nearby_places", "nearby_articles")
