"""Counts by web map tile, from the finest zoom level upwards."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_counts(points: DataFrame, category: str, zooms: range, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Points, their mean place and most frequent `category` (ties to the smallest) of each tile and zoom level.

    Points are counted once, at the finest level; a tile of a coarser level is the sum of the tiles inside it.
    """
    finest, size = max(zooms), float(2 ** max(zooms))
    angle = F.radians(latitude)
    column = F.floor(size * (F.col(longitude) + 180) / 360)
    row = F.floor(size * (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2)
    sums = [F.sum(c).alias(c) for c in ("n", "lat", "lon")]

    fine = points.groupBy(column.alias("x"), row.alias("y"), F.col(category).alias("value")).agg(
        F.count("*").alias("n"), F.sum(latitude).alias("lat"), F.sum(longitude).alias("lon"))
    levels = F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom")
    tile = [F.expr(f"cast(shiftright({c}, {finest} - zoom) as int)").alias(f"tile_{c}") for c in ("x", "y")]
    kinds = fine.select("*", levels).groupBy("zoom", *tile, "value").agg(*sums)
    top = F.min_by("value", F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), F.col("value"))))
    return kinds.groupBy("zoom", "tile_x", "tile_y").agg(*sums, top.alias(f"top_{category}")).select(
        "zoom", "tile_x", "tile_y", "n", (F.col("lat") / F.col("n")).alias("latitude"),
        (F.col("lon") / F.col("n")).alias("longitude"), f"top_{category}")
