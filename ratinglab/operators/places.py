"""Places on the globe: distances, a grid to join near ones by, and each listing's nearest rivals.

A grid for a radius has bands of latitude at least as high as the radius, each cut into cells at least as wide,
so everything within the radius of a point lies in a few cells around it, across the date line and the poles too.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.operators.businesses import distinct_businesses
from ratinglab.session import shared_dir

EARTH_KM = 6371.0
RADIUS_KM = 10.0
RIVALS = 5
#: The radius shrinks by this factor for each earlier, finer search.
FINER, SEARCHES = 4, 4
#: Cells and ranges are this much larger than exact ones, so that rounding loses no place.
MARGIN = 1 + 1e-9


def located() -> Column:
    """Coordinates that lie on the globe; false if one is null or not a number."""
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance of two points in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half_lat, half_lon = (b - a) / 2, (F.radians(lon_b) - F.radians(lon_a)) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _band_height(radius: float) -> float:
    return math.degrees(radius / EARTH_KM) * MARGIN


def _band(radius: float) -> Column:
    return F.floor((F.col("latitude") + 90) / _band_height(radius)).cast("int")


def _cells_in(band: Column, radius: float) -> Column:
    """How many cells a band has: none narrower than the radius where the band is closest to a pole."""
    height = _band_height(radius)
    to_pole = F.least(F.lit(90.0), F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90)))
    return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(to_pole)) / height)).cast("int")


def cell(radius: float) -> Column:
    """(band, number): the cell that holds the row's latitude and longitude."""
    band = _band(radius)
    cells = _cells_in(band, radius)
    number = F.floor((F.col("longitude") + 180) / 360 * cells).cast("int") % cells
    return F.struct(band.alias("band"), number.alias("number"))


def cells_around(radius: float) -> Column:
    """All cells that may hold places within ``radius`` of the row's latitude and longitude."""
    angle = radius / EARTH_KM * MARGIN
    near_pole = F.abs("latitude") + math.degrees(angle) >= 90
    reach = F.when(near_pole, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), math.sin(angle) / F.cos(F.radians("latitude"))))) * MARGIN)

    def in_band(band: Column) -> Column:
        cells = _cells_in(band, radius)
        first = F.floor((F.col("longitude") + 180 - reach) / 360 * cells).cast("int")
        last = F.floor((F.col("longitude") + 180 + reach) / 360 * cells).cast("int")
        numbers = F.sequence(first, F.least(last, first + cells - 1))
        return F.transform(numbers, lambda n: F.struct(band.alias("band"), F.pmod(n, cells).cast("int").alias("number")))

    return F.flatten(F.transform(F.array(*[_band(radius) + step for step in (-1, 0, 1)]), in_band))


def nearest_rivals(businesses: DataFrame, k: int = RIVALS, radius: float = RADIUS_KM) -> DataFrame:
    """(business_id, rank, rival_id, distance_km, rival_stars): each listing's ``k`` nearest rivals.

    A rival is another open listing within ``radius`` km that shares a category, compared exactly; null and
    blank ones don't count. Equal distances are ordered by id. Copies of a listing count once; listings
    without coordinates on the globe neither have rivals nor are any.

    The search starts with a small radius. Listings that find ``k`` rivals within it are done, the others go on
    to a wider one, so a listing in a crowded town never meets the whole town. Of the rivals at one spot only
    the first ``k + 1`` ids of a category can be among anyone's nearest, so a crowded address does not matter
    either.

    Each search joins by merging. A listing asks in many cells under each category, which size estimates leave
    out, so Spark would take that side for a small one and gather it in the driver to broadcast it.
    """
    shared_dir(businesses.sparkSession)
    kinds = F.array_distinct(F.filter("categories", lambda c: c.rlike(r"\S")))
    # one meridian has two names; equal places must have equal distances
    east = F.when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    places = (distinct_businesses(businesses.where(located())).withColumn("longitude", east)
              .select("business_id", "latitude", "longitude", "stars", "is_open", kinds.alias("kinds"))
              .where(F.size("kinds") > 0).checkpoint())
    spot = Window.partitionBy("kind", "latitude", "longitude").orderBy("business_id")
    rivals = (places.where("is_open = 1").select("*", F.explode("kinds").alias("kind"))
              .withColumn("nth", F.row_number().over(spot)).where(F.col("nth") <= k + 1)
              .select(F.col("business_id").alias("rival_id"), "latitude", "longitude", "kind",
                      F.col("stars").alias("rival_stars")).checkpoint())
    waiting, results = places.select("business_id", "latitude", "longitude", "kinds"), []
    by_distance = Window.partitionBy("business_id").orderBy("distance_km", "rival_id")
    for step in reversed(range(SEARCHES)):
        reach = radius / FINER ** step
        asking = (waiting.withColumn("cell", F.explode(cells_around(reach))).withColumn("kind", F.explode("kinds"))
                  .withColumnsRenamed({"latitude": "lat", "longitude": "lon"}).drop("kinds"))
        near = (asking.join(rivals.withColumn("cell", cell(reach)).hint("merge"), ["cell", "kind"])
                .where("rival_id <> business_id")
                .select("business_id", "rival_id", distance_km("lat", "lon", "latitude", "longitude").alias("distance_km"),
                        "rival_stars")
                .where(F.col("distance_km") <= reach).dropDuplicates(["business_id", "rival_id"])
                .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).checkpoint())
        if step:
            done = near.where(F.col("rank") == k).select("business_id")
            near = near.join(done, "business_id", "left_semi")
            waiting = waiting.join(done, "business_id", "left_anti").checkpoint()
        results.append(near)
    return reduce(DataFrame.unionByName, results).select("business_id", "rank", "rival_id", "distance_km", "rival_stars")
