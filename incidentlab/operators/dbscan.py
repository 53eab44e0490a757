"""Exact DBSCAN over a grid index, as joins and aggregations.

Coinciding points collapse to weighted distinct points.  Space is cut into
cells of side eps/sqrt(2), so any two points of one cell are neighbours, and
each cell into 8 x 8 micro-cells.  A cell holding at least ``min_samples``
points is entirely core.  Other neighbour questions ("how many points within
eps", "lowest cluster within eps") are answered hierarchically: a candidate
cell or micro-cell wholly inside the eps-disc contributes its summary, one
wholly outside contributes nothing, and only points of micro-cells cut by
the circle are compared one by one.  Core cells are linked when two of their
core points are neighbours (bounding boxes and extreme points decide most
pairs, boxes split again and again decide the others), components come from min-label propagation on
the cell graph with a checkpoint each round, and clusters are numbered by
their smallest core key.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.operators.components import connected_components
from incidentlab.operators.lookup import small_side
from incidentlab.session import cut_lineage

SUB = 8  # micro-cells per cell side
SPLIT = 4  # smaller boxes per side of a box that is split


def _bbox_d2(x: Column, y: Column, x0: Column, x1: Column, y0: Column, y1: Column):
    dx = F.greatest(x0 - x, F.lit(0.0), x - x1)
    dy = F.greatest(y0 - y, F.lit(0.0), y - y1)
    fx = F.greatest(F.abs(x - x0), F.abs(x - x1))
    fy = F.greatest(F.abs(y - y0), F.abs(y - y1))
    return dx * dx + dy * dy, fx * fx + fy * fy


def _summary(q: DataFrame, keys: list[str], how: str) -> DataFrame:
    agg = F.sum("v") if how == "sum" else F.min("v")
    return q.groupBy(*keys).agg(agg.alias("v"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                                F.min("y").alias("y0"), F.max("y").alias("y1"),
                                *([F.first("cx").alias("cx"), F.first("cy").alias("cy")]
                                  if "mx" in keys else []))


def neighbour_agg(p: DataFrame, q: DataFrame, eps: float, how: str) -> DataFrame:
    """Per point of ``p`` (pid, x, y, cx, cy): sum or min of ``q.v`` over q within eps."""
    spark = p.sparkSession
    e2 = eps * eps
    offsets = spark.createDataFrame([(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)],
                                    "dx long, dy long")
    cells = _summary(q, ["cx", "cy"], how).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), "v", "x0", "x1", "y0", "y1")
    cand = (p.select("pid", "x", "y", "cx", "cy").crossJoin(F.broadcast(offsets))
             .select("pid", "x", "y", (F.col("cx") + F.col("dx")).alias("ncx"),
                     (F.col("cy") + F.col("dy")).alias("ncy"))
             .join(cells, ["ncx", "ncy"]))
    near, far = _bbox_d2(F.col("x"), F.col("y"), F.col("x0"), F.col("x1"), F.col("y0"),
                         F.col("y1"))
    cand = cand.withColumn("near", near).withColumn("far", far)
    whole = cand.where(F.col("far") <= e2).select("pid", "v")
    cut = cand.where((F.col("near") <= e2) & (F.col("far") > e2)).select("pid", "x", "y",
                                                                          "ncx", "ncy")
    micros = _summary(q, ["mx", "my"], how).select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), "mx", "my", "v", "x0", "x1", "y0", "y1")
    mc = cut.join(micros, ["ncx", "ncy"])
    mc = mc.withColumn("near", near).withColumn("far", far)
    whole_m = mc.where(F.col("far") <= e2).select("pid", "v")
    cut_m = mc.where((F.col("near") <= e2) & (F.col("far") > e2)).select(
        "pid", F.col("x").alias("px"), F.col("y").alias("py"), "mx", "my")
    pts = q.select("mx", "my", F.col("x").alias("qx"), F.col("y").alias("qy"), "v")
    d2 = (F.col("px") - F.col("qx")) ** 2 + (F.col("py") - F.col("qy")) ** 2
    exact = cut_m.join(pts, ["mx", "my"]).where(d2 <= e2).select("pid", "v")
    agg = F.sum("v") if how == "sum" else F.min("v")
    return whole.unionByName(whole_m).unionByName(exact).groupBy("pid").agg(agg.alias("v"))


def _cell_id(cx: Column, cy: Column) -> Column:
    return (cx + F.lit(1 << 30)) * F.lit(1 << 31) + (cy + F.lit(1 << 30))


def _extremes(cores: DataFrame) -> DataFrame:
    keys = [F.col("x"), F.col("y"), F.col("x") + F.col("y"), F.col("x") - F.col("y")]
    pt = F.struct(F.col("x").alias("x"), F.col("y").alias("y"))
    aggs = []
    for i, k in enumerate(keys):
        aggs += [F.min_by(pt, k).alias(f"lo{i}"), F.max_by(pt, k).alias(f"hi{i}")]
    ex = cores.groupBy("cx", "cy").agg(
        *aggs, F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
        F.max("y").alias("y1"))
    return ex.select("cx", "cy", "x0", "x1", "y0", "y1",
                     F.array(*[F.col(f"{s}{i}") for i in range(4) for s in ("lo", "hi")])
                     .alias("ext"))


def _boxes(cores: DataFrame, side: float, name: str) -> DataFrame:
    """Cores in each square of a grid: their number and bounding box, in columns that begin with ``name``."""
    return cores.groupBy(F.floor(F.col("x") / side).alias(f"{name}_cx"), F.floor(F.col("y") / side).alias(f"{name}_cy")).agg(
        F.count("*").alias(f"{name}_n"), F.min("x").alias(f"{name}_x0"), F.max("x").alias(f"{name}_x1"),
        F.min("y").alias(f"{name}_y0"), F.max("y").alias(f"{name}_y1"))


def _box_distances() -> tuple[Column, Column]:
    """Squares of the least and the greatest distance that points of box a and box b can have."""
    c = F.col
    gaps = [F.greatest(c(f"b_{v}0") - c(f"a_{v}1"), c(f"a_{v}0") - c(f"b_{v}1"), F.lit(0.0)) for v in "xy"]
    spans = [F.greatest(c(f"b_{v}1") - c(f"a_{v}0"), c(f"a_{v}1") - c(f"b_{v}0")) for v in "xy"]
    return gaps[0] * gaps[0] + gaps[1] * gaps[1], spans[0] * spans[0] + spans[1] * spans[1]


def close_pairs(cores: DataFrame, pairs: DataFrame, eps: float, side: float, most_compared: int = 10_000) -> DataFrame:
    """Those pairs of cells (a_cx, a_cy, b_cx, b_cy) that hold two cores within ``eps`` of each other.

    Boxes around the cores decide a pair when they are wholly within reach, or out of it.  Cores are
    compared one by one only where that takes ``most_compared`` comparisons at most; larger
    boxes are split into SPLIT x SPLIT smaller ones, of which only those across the edge of reach go on.
    """
    ids, e2 = ["a_cx", "a_cy", "b_cx", "b_cy"], eps * eps
    near, far = _box_distances()
    found, scale = [], 1
    left = pairs.select(ids).join(_boxes(cores, side, "a"), ["a_cx", "a_cy"]).join(_boxes(cores, side, "b"), ["b_cx", "b_cy"])
    while True:
        left = cut_lineage(left.where(near <= e2).withColumn("within", far <= e2))
        cells = [F.floor(F.col(c) / scale).alias(c) for c in ids]
        found.append(left.where("within").select(cells))
        left = left.withColumn("decided", F.max("within").over(Window.partitionBy(*[F.floor(F.col(c) / scale) for c in ids]))).where("NOT decided")
        few = F.col("a_n") * F.col("b_n") <= most_compared
        point = [F.floor(F.col(v) / (side / scale)) for v in "xy"]
        a, b = (cores.select(point[0].alias(f"{n}_cx"), point[1].alias(f"{n}_cy"), F.col("x").alias(f"{n}x"), F.col("y").alias(f"{n}y")) for n in "ab")
        open_ids = left.where(few).select(ids)
        # Cores of crowded cells are left out before the others are dealt out by cell.
        b = b.join(small_side(open_ids.select("b_cx", "b_cy").distinct()), ["b_cx", "b_cy"], "left_semi")
        compared = (a.join(small_side(open_ids), ["a_cx", "a_cy"]).join(b, ["b_cx", "b_cy"])
                    .where((F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2 <= e2))
        found.append(compared.select(cells))
        large = left.where(~few).drop("within", "decided")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        scale *= SPLIT
        for name in "ab":  # one side after the other, so that most small boxes meet only one large box
            whole = [F.floor(F.col(f"{name}_c{v}") / SPLIT).alias(f"{name}_p{v}") for v in "xy"]
            small = _boxes(cores, side / scale, name).select("*", *whole)
            other = [c for c in large.columns if not c.startswith(f"{name}_")]
            large = large.select(*other, *[F.col(f"{name}_c{v}").alias(f"{name}_p{v}") for v in "xy"]).join(
                small, [f"{name}_px", f"{name}_py"]).drop(f"{name}_px", f"{name}_py").where(near <= e2)
        left = large


def dbscan(points: DataFrame, eps: float, min_samples: int, key: str = "case_number",
           x: str = "latitude", y: str = "longitude") -> DataFrame:
    """(key, cluster, is_core) for every input row; noise is -1."""
    e2 = eps * eps
    t = eps / math.sqrt(2) / SUB
    base = points.select(key, F.col(x).alias("x"), F.col(y).alias("y")).withColumns({
        "mx": F.floor(F.col("x") / t), "my": F.floor(F.col("y") / t)}).withColumns({
        "cx": F.floor(F.col("mx") / SUB), "cy": F.floor(F.col("my") / SUB)})
    base = cut_lineage(base)
    distinct = cut_lineage(base.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("w"), F.min(key).alias("pid"), F.first("mx").alias("mx"),
        F.first("my").alias("my"), F.first("cx").alias("cx"), F.first("cy").alias("cy")))
    weights = distinct.groupBy("cx", "cy").agg(F.sum("w").alias("cw"))
    tagged = distinct.join(small_side(weights), ["cx", "cy"])
    sparse = tagged.where(F.col("cw") < min_samples)
    counts = neighbour_agg(sparse, distinct.withColumn("v", F.col("w")), eps, "sum")
    core_flag = (tagged.join(counts, "pid", "left")
                       .withColumn("is_core", (F.col("cw") >= min_samples)
                                   | (F.coalesce("v", F.lit(0)) >= min_samples))
                       .drop("v"))
    core_flag = cut_lineage(core_flag)
    cores = core_flag.where("is_core")
    # Core-cell graph.
    ex = _extremes(cores)
    a = ex.select(*[F.col(c).alias(f"a_{c}") for c in ex.columns])
    b = ex.select(*[F.col(c).alias(f"b_{c}") for c in ex.columns])
    spark = points.sparkSession
    offsets = spark.createDataFrame([(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)
                                     if (dx, dy) > (0, 0)], "dx long, dy long")
    pairs = (a.crossJoin(F.broadcast(offsets))
              .withColumn("b_cx", F.col("a_cx") + F.col("dx"))
              .withColumn("b_cy", F.col("a_cy") + F.col("dy"))
              .join(b, ["b_cx", "b_cy"]))
    gx = F.greatest(F.col("b_x0") - F.col("a_x1"), F.col("a_x0") - F.col("b_x1"), F.lit(0.0))
    gy = F.greatest(F.col("b_y0") - F.col("a_y1"), F.col("a_y0") - F.col("b_y1"), F.lit(0.0))
    pairs = pairs.where(gx * gx + gy * gy <= e2)
    hit = F.exists("a_ext", lambda p: F.exists(
        "b_ext", lambda q: (p["x"] - q["x"]) ** 2 + (p["y"] - q["y"]) ** 2 <= e2))
    pairs = cut_lineage(pairs.withColumn("hit", hit).select("a_cx", "a_cy", "b_cx", "b_cy", "hit"))
    sure = pairs.where("hit")
    open_pairs = pairs.where(~F.col("hit"))
    checked = close_pairs(cores, open_pairs, eps, t * SUB)
    edges = sure.select("a_cx", "a_cy", "b_cx", "b_cy").unionByName(checked).select(
        _cell_id(F.col("a_cx"), F.col("a_cy")).alias("a"),
        _cell_id(F.col("b_cx"), F.col("b_cy")).alias("b"))
    # Clusters are settled for cells, so that the points of a crowded cell or a huge cluster are never brought together.
    nodes = cores.groupBy(_cell_id(F.col("cx"), F.col("cy")).alias("node")).agg(F.min("pid").alias("k"))
    comp = nodes.join(connected_components(edges), "node", "left").select(
        "node", "k", F.coalesce("component", "node").alias("comp"))
    # Number clusters by their smallest core key.
    first_key = comp.groupBy("comp").agg(F.min("k").alias("k0"))
    numbered = first_key.withColumn("cluster", (F.row_number().over(Window.orderBy("k0")) - 1)
                                    .cast("int"))
    cell_lab = cut_lineage(comp.join(numbered, "comp").select("node", "cluster"))
    core_lab = cores.withColumn("node", _cell_id(F.col("cx"), F.col("cy"))).join(small_side(cell_lab), "node").select(
        "pid", "x", "y", "mx", "my", "cx", "cy", "cluster")
    core_lab = cut_lineage(core_lab)
    border_cand = core_flag.where(~F.col("is_core"))
    border = neighbour_agg(border_cand, core_lab.withColumn("v", F.col("cluster")), eps, "min")
    point_lab = (core_flag.join(core_lab.select("pid", "cluster"), "pid", "left")
                          .join(border.withColumnRenamed("v", "border"), "pid", "left")
                          .select("x", "y", "is_core",
                                  F.coalesce("cluster", "border", F.lit(-1)).cast("int")
                                  .alias("cluster")))
    return base.join(point_lab, ["x", "y"]).select(key, "cluster", "is_core")
