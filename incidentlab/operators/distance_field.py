"""Silhouette of every row of a table of places, without comparing rows with each other.

The mean distance from a place to a cluster changes smoothly over the map.  It is therefore
computed at the corners of a fixed grid, from counts and mean places of small cells, and
interpolated for each row.  The work at the corners is the same for every table size; rows
are read twice and never shuffled.  Clusters of few rows are compared with exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.operators.lookup import collect_bounded

#: Each cluster's distances take about 130 kB for 128 squares.
MAX_FIELDS = 1000


def silhouette_of_all(df: DataFrame, x: str, y: str, label: str, key: str = "case_number",
                      squares: int = 128, few: int = 200) -> DataFrame:
    """``key``, ``label`` and silhouette of each row.

    The grid has ``squares`` squares along the longer side of the area.  A mean distance to a
    cluster of more than ``few`` rows is off by less than a square's diagonal, and by far less
    where the cluster is wider than a few squares.  A row alone in its cluster scores 0, as do
    all rows if there is one cluster.  Rows without a place or label are left out.
    """
    rows = df.select(key, label, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna(subset=[label, "_x", "_y"])
    schema = rows.select(key, label, F.lit(0.0).cast("double").alias("silhouette")).schema
    west, east, south, north = rows.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if west is None:
        return rows.sparkSession.createDataFrame([], schema)
    side = max(east - west, north - south) / squares or 1.0
    corners = np.arange(squares + 1) * side

    def to_corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Summed distances from each corner to the rows of these cells, for each cluster."""
        for cells in batches:
            for cluster, own in cells.groupby(label):
                field = np.zeros((squares + 1, squares + 1))
                for k in range(0, len(own), 32):
                    part = own.iloc[k:k + 32]
                    dx = (corners[:, None] + west - part["cx"].to_numpy()) ** 2
                    dy = (corners[:, None] + south - part["cy"].to_numpy()) ** 2
                    field += np.sqrt(dx[:, None, :] + dy[None, :, :]) @ part["n"].to_numpy(float)
                yield pd.DataFrame({label: [cluster], "n": [own["n"].sum()], "field": [field.tobytes()]})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        field = sum(np.frombuffer(f) for f in parts["field"])
        return pd.DataFrame({label: parts[label][:1], "n": [parts["n"].sum()], "field": [field.tobytes()]})

    half = side / 2
    cells = rows.groupBy(label, F.floor((F.col("_x") - west) / half).alias("gx"), F.floor((F.col("_y") - south) / half).alias("gy")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("cx"), F.avg("_y").alias("cy"))
    kind = f"`{label}` {rows.schema[label].dataType.simpleString()}, n bigint, field binary"
    spread = cells.repartition(rows.sparkSession.sparkContext.defaultParallelism, "gx", "gy")
    fields = collect_bounded(spread.mapInPandas(to_corners, kind).groupBy(label).applyInPandas(add_up, kind), MAX_FIELDS, "clusters")
    clusters = np.array([f[label] for f in fields])
    sizes = np.array([f["n"] for f in fields])
    small = clusters[sizes <= few].tolist()
    near = collect_bounded(rows.where(F.col(label).isin(small)).select(label, "_x", "_y"), few * len(small), "small clusters") if small else []
    shared = rows.sparkSession.sparkContext.broadcast((
        [np.frombuffer(f["field"]).reshape(squares + 1, -1) for f in fields],
        {c: [(p["_x"], p["_y"]) for p in near if p[label] == c] for c in small}))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grids, points = shared.value
        for pdf in batches:
            px, py = pdf["_x"].to_numpy(), pdf["_y"].to_numpy()
            u, v = (px - west) / side, (py - south) / side
            i, j = (np.clip(t.astype(int), 0, squares - 1) for t in (u, v))
            u, v = u - i, v - j
            sums = np.empty((len(clusters), len(pdf)))
            for k, (cluster, grid) in enumerate(zip(clusters.tolist(), grids)):
                if cluster in points:
                    sums[k] = sum(np.hypot(px - a, py - b) for a, b in points[cluster])
                else:
                    sums[k] = ((1 - u) * ((1 - v) * grid[i, j] + v * grid[i, j + 1])
                               + u * ((1 - v) * grid[i + 1, j] + v * grid[i + 1, j + 1]))
            own = clusters[:, None] == pdf[label].to_numpy()
            means = sums / np.maximum(sizes[:, None] - own, 1)
            inside, outside = np.where(own, means, 0).sum(0), np.where(own, np.inf, means).min(0)
            most = np.maximum(inside, outside)
            scored = ((own * sizes[:, None]).sum(0) > 1) & (most > 0) & np.isfinite(most)
            value = np.divide(outside - inside, most, out=np.zeros(len(pdf)), where=scored)
            yield pd.DataFrame({key: pdf[key], label: pdf[label], "silhouette": value})

    return rows.mapInPandas(score, schema)
