"""Incidents that follow another of the same kind nearby within a few days.

Points are dealt to cells so small that all points of a cell are near each other, and to periods as
long as the time limit. An incident later than the first of its cell and period is then a repeat
without any comparison. Only the first of a cell and period, if the cell was quiet before, is compared
with points of neighbouring cells. Such moments of one cell lie further apart than the time limit,
so a point is compared with one moment of each neighbouring cell at most, however busy the place is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["kind", "gx", "gy", "period"]


def near_repeat_counts(events: DataFrame, kind: str, x: str, y: str, time: str, distance: float, days: int) -> DataFrame:
    """Rows, near repeats and their rate for each value of `kind`.

    A near repeat has another row of its kind within `distance` (Euclidean) that is earlier by more than 0 and at
    most `days` days. Rows without a kind, place or time are left out.
    """
    side, limit = distance / math.sqrt(2) * (1 - 1e-9), days * 86_400_000_000
    at = F.unix_micros(F.col(time).cast("timestamp"))
    points = events.select(
        F.col(kind).alias("kind"), F.col(x).alias("x"), F.col(y).alias("y"), at.alias("at"), F.floor(F.col(x) / side).alias("gx"),
        F.floor(F.col(y) / side).alias("gy"), F.floor(at / limit).alias("period")).dropna()

    cells = points.groupBy(*CELL).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    previous = cells.select("kind", "gx", "gy", (F.col("period") + 1).alias("period"), F.col("last").alias("previous"))
    quiet = cells.join(previous, CELL, "left").where(F.col("previous").isNull() | (F.col("first") - F.col("previous") > limit))
    openers = points.join(quiet.select(*CELL, F.col("first").alias("at")), [*CELL, "at"])

    openers = openers.groupBy(*CELL, "x", "y", "at").agg(F.count("*").alias("n"))
    around = [(i, j) for i in range(-2, 3) for j in range(-2, 3) if (i, j) != (0, 0)]
    places = F.array(*[F.struct((F.col("gx") + i).alias("gx"), (F.col("gy") + j).alias("gy"), (F.col("period") - p).alias("period"))
                       for i, j in around for p in (0, 1)])
    asked = openers.select("kind", F.col("x").alias("x0"), F.col("y").alias("y0"), F.col("at").alias("at0"), "n", F.inline(places))
    gap, dx, dy = F.col("at0") - F.col("at"), F.col("x0") - F.col("x"), F.col("y0") - F.col("y")
    near = (gap > 0) & (gap <= limit) & (dx * dx + dy * dy <= distance * distance)
    followed = asked.join(points, CELL).where(near).groupBy("kind", "x0", "y0", "at0").agg(F.first("n").alias("n"))

    totals = points.groupBy("kind").agg(F.count("*").alias("n"))
    first_ones = openers.groupBy("kind").agg(F.sum("n").alias("openers"))
    after_all = followed.groupBy("kind").agg(F.sum("n").alias("followed"))
    repeats = F.col("n") - F.coalesce("openers", F.lit(0)) + F.coalesce("followed", F.lit(0))
    return totals.join(first_ones, "kind", "left").join(after_all, "kind", "left").select(
        F.col("kind").alias(kind), "n", repeats.alias("near_repeats"), (repeats / F.col("n")).alias("rate"))
