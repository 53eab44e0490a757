"""The training chain, the published model and the tables built from it, against pandas over the same incidents."""

from __future__ import annotations


import numpy as np
import pandas as pd
import pytest
from incidentlab.operators.incidents import valid_incidents
from incidentlab.plans import drift
from incidentlab.plans.cleaning import require_rules
from incidentlab.sources.tables import incident_reports


@pytest.fixture(scope="module")
def valid(spark, small_dir):
    rows = valid_incidents(incident_reports(spark, small_dir), keep=["primary_type", "arrest"])
    return rows.select("case_number", "latitude", "longitude", "hour", "primary_type").toPandas().set_index("case_number").sort_index()


def nearest(points, centroids):
    return np.argmin(((points[:, None] - np.array(centroids)) ** 2).sum(2), 1)


def test_broken_rules_warn_or_fail(spark):
    report = spark.createDataFrame([("fine", 0, True), ("not_null:beat", 3, False)], "rule string, violations bigint, passed boolean")
    with pytest.warns(UserWarning, match="not_null:beat is broken by 3"):
        require_rules(report, ("lat_in_box",))
    with pytest.raises(RuntimeError, match="not_null:beat"):
        require_rules(report, ("not_null:beat",))


def test_drift_report_equals_numpy(spark, duck, sf_dir):
    from incidentlab.operators.incidents_sql import with_incidents

    rows = duck.execute(with_incidents("SELECT event_year, latitude, longitude, CAST(hour AS DOUBLE) AS hour_of_day, "
                                       "CASE lower(arrest) WHEN 'true' THEN 1.0 WHEN 'false' THEN 0.0 END AS arrest_rate FROM incidents")).df()
    ref, cur = (rows[rows["event_year"] == year] for year in (2023, 2024))
    got = {r.feature: r for r in drift.drift_report(spark, sf_dir).collect()}
    for feature in ("latitude", "longitude", "hour_of_day"):
        a, b = np.sort(ref[feature].dropna()), np.sort(cur[feature].dropna())
        grid = np.union1d(a, b)
        distance = np.abs(np.searchsorted(a, grid, "right") / len(a) - np.searchsorted(b, grid, "right") / len(b)).max()
        assert got[feature].statistic == pytest.approx(distance, abs=5.1e-5)
    assert got["arrest_rate"].statistic == pytest.approx(abs(ref["arrest_rate"].mean() - cur["arrest_rate"].mean()), abs=5.1e-5)
    assert {r.drifted_total for r in got.values()} == {sum(r.drift_detected for r in got.values())}
    with pytest.raises(ValueError, match="no rows"):
        drift.drift_report(spark, sf_dir, cur_year=1999)
