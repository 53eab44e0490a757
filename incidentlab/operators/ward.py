"""Ward agglomerative clustering of all rows through grid micro-clusters.

Rows are summarised by a distributed aggregation into micro-clusters
(count and coordinate sums per grid cell).  The cell side is a parameter, so
rows are treated alike at every table size, and the number of cells follows
from the area covered: the city box has at most 81 x 81 cells of the default
side.  Ward merging (merge cost n_a*n_b/(n_a+n_b)*|c_a-c_b|^2) runs on those
summaries with the nearest-neighbour-chain algorithm; the cut at k labels every
micro-cluster and a broadcast join labels every row.  With one distinct point
per cell the result is exact Ward; coarser cells approximate it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.operators.lookup import collect_bounded

#: Degrees, about 500 m.
CELL_SIDE = 0.005
MAX_CELLS = 20_000


def micro_clusters(df: DataFrame, x: str, y: str, side: float) -> DataFrame:
    return (df.select(F.floor(F.col(x) / side).alias("gx"), F.floor(F.col(y) / side).alias("gy"),
                      x, y)
              .groupBy("gx", "gy").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"),
                                       F.sum(y).alias("sy")))


def ward_tree(n: np.ndarray, c: np.ndarray, k: int) -> np.ndarray:
    """Labels 0..k-1 of weighted points after Ward merging down to k clusters (NN-chain)."""
    m = len(n)
    size = n.astype(float).copy()
    cent = c.astype(float).copy()
    active = np.ones(m, dtype=bool)
    parent = np.arange(m)
    merges = []
    chain: list[int] = []
    remaining = m
    while remaining > 1:
        if not chain:
            chain.append(int(np.argmax(active)))
        a = chain[-1]
        cost = size[a] * size / (size[a] + size) * ((cent - cent[a]) ** 2).sum(1)
        cost[~active] = np.inf
        cost[a] = np.inf
        b = int(np.argmin(cost))
        if len(chain) > 1 and cost[chain[-2]] <= cost[b]:
            b = chain[-2]
        if len(chain) > 1 and b == chain[-2]:
            chain.pop()
            chain.pop()
            merges.append((cost[b], a, b))
            tot = size[a] + size[b]
            cent[a] = (cent[a] * size[a] + cent[b] * size[b]) / tot
            size[a] = tot
            active[b] = False
            parent[b] = a
            remaining -= 1
        else:
            chain.append(b)
    # Replay merges by height and stop at k clusters (Ward is reducible, so order is valid).
    merges.sort(key=lambda t: t[0])
    uf = np.arange(m)

    def find(i):
        while uf[i] != i:
            uf[i] = uf[uf[i]]
            i = uf[i]
        return i
    for _, a, b in merges[: max(0, m - k)]:
        ra, rb = find(a), find(b)
        uf[rb] = ra
    roots = np.array([find(i) for i in range(m)])
    uniq = {r: j for j, r in enumerate(sorted(set(roots)))}
    return np.array([uniq[r] for r in roots])


def ward(df: DataFrame, k: int, x: str = "latitude", y: str = "longitude",
         side: float = CELL_SIDE) -> DataFrame:
    """Input rows with a ``cluster`` column (0..k-1, ordered by centroid x then y).

    An area with more than ``MAX_CELLS`` occupied cells needs a longer ``side``, and is refused.
    """
    spark = df.sparkSession
    micro = micro_clusters(df, x, y, side)
    rows = collect_bounded(micro, MAX_CELLS, "Ward micro-clusters")
    n = np.array([r["n"] for r in rows], dtype=float)
    c = np.array([[r["sx"] / r["n"], r["sy"] / r["n"]] for r in rows])
    lab = ward_tree(n, c, min(k, len(rows)))
    cents = {}
    for j in set(lab):
        mask = lab == j
        cents[j] = tuple((c[mask] * n[mask, None]).sum(0) / n[mask].sum())
    order = {j: i for i, j in enumerate(sorted(cents, key=lambda j: cents[j]))}
    table = spark.createDataFrame([(int(r["gx"]), int(r["gy"]), order[int(l)])
                                   for r, l in zip(rows, lab)], "gx long, gy long, cluster int")
    keyed = df.withColumn("gx", F.floor(F.col(x) / side)).withColumn("gy", F.floor(F.col(y) / side))
    return keyed.join(F.broadcast(table), ["gx", "gy"]).drop("gx", "gy")
