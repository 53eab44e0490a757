"""DBSCAN against a brute-force NumPy implementation of the same definition."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from incidentlab.operators import dbscan as dbscan_module
from incidentlab.operators.dbscan import close_pairs, dbscan
from incidentlab.plans import density
from incidentlab.session import cut_lineage


def brute_dbscan(keys, pts, eps, min_samples):
    n = len(pts)
    e2 = eps * eps
    counts = np.zeros(n, dtype=int)
    nbrs = []
    for i in range(0, n, 1000):
        d2 = ((pts[i:i + 1000, None, :] - pts[None, :, :]) ** 2).sum(-1)
        m = d2 <= e2
        counts[i:i + 1000] = m.sum(1)
        nbrs.extend(np.nonzero(r)[0] for r in m)
    core = counts >= min_samples
    parent = np.arange(n)

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for i in np.nonzero(core)[0]:
        for j in nbrs[i]:
            if core[j]:
                ra, rb = find(i), find(j)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    roots = {}
    for i in np.nonzero(core)[0]:
        r = find(i)
        roots[r] = min(roots.get(r, keys[i]), keys[i])
    order = {r: c for c, (r, _) in enumerate(sorted(roots.items(), key=lambda kv: kv[1]))}
    label = np.full(n, -1)
    for i in np.nonzero(core)[0]:
        label[i] = order[find(i)]
    for i in np.nonzero(~core)[0]:
        cl = [label[j] for j in nbrs[i] if core[j]]
        if cl:
            label[i] = min(cl)
    return label, core


def _compare(rows, keys, pts, eps, min_samples):
    got = {r["case_number"]: (r["cluster"], r["is_core"]) for r in rows}
    lab, core = brute_dbscan(keys, pts, eps, min_samples)
    for k, l, c in zip(keys, lab, core):
        assert got[k] == (l, bool(c)), k


def test_dense_cells_are_compared_by_boxes(spark, monkeypatch):
    """Two dense cells whose nearest cores are just within reach, just out of it, or clearly so."""
    rng = np.random.default_rng(6)
    eps, side = 1.0, 1 / np.sqrt(2)
    left = np.column_stack([rng.uniform(0, 0.3, 20_000), rng.uniform(0, 0.7, 20_000)])
    sizes = []

    def counted(df):
        kept = cut_lineage(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(dbscan_module, "cut_lineage", counted)
    for gap, linked in ((0.999, True), (1.001, False), (0.95, True)):
        edge = left[left[:, 0].argmax()]
        right = np.column_stack([rng.uniform(edge[0] + gap, 2 * side, 20_000), np.full(20_000, edge[1])])
        right[0] = edge + [gap, 0]
        cores = spark.createDataFrame(pd.DataFrame(np.vstack([left, right]), columns=["x", "y"])).repartition(4)
        pairs = spark.createDataFrame([(0, 0, 1, 0)], "a_cx long, a_cy long, b_cx long, b_cy long")
        assert close_pairs(cores, pairs, eps, side).count() == linked
    assert len(sizes) > 3 and max(sizes) < 5000  # box pairs, where 400 million pairs of cores were possible


def test_dbscan_small_cases(spark):
    rng = np.random.default_rng(9)
    blobs = [rng.normal(c, 0.002, (n, 2)) for c, n in (((0.0, 0.0), 150), ((0.03, 0.0), 120),
                                                        ((0.0, 0.05), 40))]
    chain = np.array([[0.06 + 0.006 * i, 0.06] for i in range(30)])  # a long thin chain
    dup = np.repeat([[0.1, 0.1]], 12, axis=0)  # coinciding points each count
    pts = np.concatenate(blobs + [chain, dup, rng.uniform(-0.05, 0.15, (80, 2))])
    keys = np.array([f"k{i:05d}" for i in range(len(pts))])
    df = spark.createDataFrame([(str(k), float(p[0]), float(p[1])) for k, p in zip(keys, pts)],
                               "case_number string, latitude double, longitude double")
    for eps, ms in ((0.008, 10), (0.004, 5), (0.008, 100)):
        _compare(dbscan(df, eps, ms).collect(), keys, pts, eps, ms)


def test_a_crowded_cell_is_spread_over_tasks(spark, monkeypatch):
    largest = []

    def measured(df):
        kept = cut_lineage(df)
        sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
        largest.append(max(sizes, default=0))
        return kept

    monkeypatch.setattr(dbscan_module, "cut_lineage", measured)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    points = spark.range(8000, numPartitions=4).selectExpr(
        "string(id) AS case_number", "0.001 + id * 1e-7 AS latitude", "0.001 + id % 50 * 1e-5 AS longitude")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert dbscan(points, 0.008, 10).where("cluster = 0 AND is_core").count() == 8000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(largest) < 4000


def test_dbscan_on_incidents(spark, small_dir):
    from incidentlab.operators.incidents import valid_incidents
    from incidentlab.sources.tables import incident_reports
    rows = density.geo_dbscan(spark, small_dir, eps=0.008, min_samples=20).collect()
    pdf = valid_incidents(incident_reports(spark, small_dir), keep=[]).select(
        "case_number", "latitude", "longitude").toPandas()
    _compare(rows, pdf["case_number"].to_numpy(), pdf[["latitude", "longitude"]].to_numpy(),
             0.008, 20)


def test_ward_tree_matches_naive_ward():
    from incidentlab.operators.ward import ward_tree
    rng = np.random.default_rng(4)
    pts = np.concatenate([rng.normal(c, 0.3, (15, 2)) for c in ((0, 0), (4, 0), (0, 4), (5, 5))])
    n = np.ones(len(pts))
    got = ward_tree(n, pts, 4)
    # Naive Ward: repeatedly merge the cheapest pair.
    clusters = [[i] for i in range(len(pts))]
    while len(clusters) > 4:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                a, b = pts[clusters[i]], pts[clusters[j]]
                cost = len(a) * len(b) / (len(a) + len(b)) * ((a.mean(0) - b.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    want = {frozenset(c) for c in clusters}
    have = {frozenset(np.nonzero(got == j)[0]) for j in set(got)}
    assert have == want
