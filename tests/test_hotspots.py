"""Deployed-model jobs against DuckDB statements and brute-force NumPy metrics."""

import numpy as np
import pytest
from incidentlab.operators.distance_field import silhouette_of_all
from incidentlab.plans import hotspots as h
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("cluster_sizes", h.CLUSTER_SIZES_SQL, 0),
    ("cluster_risk_profile", h.CLUSTER_RISK_PROFILE_SQL, 0),
    ("hotspot_explorer", h.HOTSPOT_EXPLORER_SQL, 1),
    ("cluster_weekend_split", h.CLUSTER_WEEKEND_SPLIT_SQL, (0, 1)),
    ("cluster_hour_heatmap", h.CLUSTER_HOUR_HEATMAP_SQL, (0, 1)),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[x[0] for x in CASES])
def test_matches_sql(spark, duck, sf_dir, name, sql, key):
    assert_same_rows(rows_of(getattr(h, name)(spark, sf_dir)), duck_rows(duck, sql), key)


def _brute(points, labels):
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    ids = np.unique(labels)
    sil = np.zeros(len(points))
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in ids if c != labels[i])
        sil[i] = (b - a) / max(a, b)
    return sil


def test_deployed_silhouette_within_bound(spark, sf_dir):
    lab = h.geo_labelled(spark, sf_dir, []).select("latitude", "longitude", "cluster_id")
    pdf = lab.toPandas()
    exact = _brute(pdf[["latitude", "longitude"]].to_numpy(), pdf["cluster_id"].to_numpy()).mean() \
        if len(pdf) <= 4000 else None
    est = h.silhouette_score(spark, sf_dir).first()["silhouette"]
    if exact is None:
        # Exact over a large table: chunked brute force.
        x = pdf[["latitude", "longitude"]].to_numpy()
        lab_arr = pdf["cluster_id"].to_numpy()
        ids = np.unique(lab_arr)
        counts = np.array([(lab_arr == c).sum() for c in ids])
        s = np.zeros(len(x))
        for i in range(0, len(x), 1000):
            d = np.sqrt(((x[i:i + 1000, None, :] - x[None, :, :]) ** 2).sum(-1))
            sums = np.stack([d[:, lab_arr == c].sum(1) for c in ids], 1)
            own = lab_arr[i:i + 1000, None] == ids[None, :]
            cnt = counts[None, :] - own
            mean = np.where(cnt > 0, sums / np.maximum(cnt, 1), np.inf)
            a = np.where(own, mean, 0).sum(1)
            b = np.where(own, np.inf, mean).min(1)
            s[i:i + 1000] = np.where((cnt * own).sum(1) == 0, 0, (b - a) / np.maximum(a, b))
        exact = s.mean()
    assert abs(est - exact) < 0.02


def test_every_incident_has_its_silhouette(spark, small_dir):
    lab = h.geo_labelled(spark, small_dir, []).select("case_number", "latitude", "longitude", "cluster_id").toPandas()
    want = dict(zip(lab["case_number"], _brute(lab[["latitude", "longitude"]].to_numpy(), lab["cluster_id"].to_numpy())))
    got = {r["case_number"]: r["silhouette"] for r in h.incident_silhouettes(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    off = np.abs([got[k] - want[k] for k in want])
    assert off.max() < 0.02 and off.mean() < 0.002


def test_silhouettes_of_wide_tiny_and_lone_clusters(spark):
    rng = np.random.default_rng(11)
    pts = np.concatenate([rng.normal(0, 1, (900, 2)), rng.normal(4, 0.5, (500, 2)), rng.normal(9, 0.01, (5, 2)), [[-5.0, 5.0]]])
    labs = np.repeat([0, 1, 2, 3], [900, 500, 5, 1])
    rows = [(i, int(c), float(x), float(y)) for i, (c, (x, y)) in enumerate(zip(labs, pts))]
    df = spark.createDataFrame([*rows, (9999, 0, None, 1.0), (9998, None, 1.0, 1.0)], "k long, c int, x double, y double")
    got = [r["silhouette"] for r in silhouette_of_all(df, "x", "y", "c", "k").orderBy("k").collect()]
    assert np.allclose(got, _brute(pts, labs), atol=0.01) and got[-1] == 0
    assert silhouette_of_all(df.where("k < 0"), "x", "y", "c", "k").count() == 0
    one = silhouette_of_all(df.where("c = 1"), "x", "y", "c", "k").agg({"silhouette": "max"}).first()[0]
    assert one == 0
