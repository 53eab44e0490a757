"""The lasting tables of incidents and runs, and category drift."""

import math

import pytest

from incidentlab.operators.category_drift import category_shift, chi_squared_tail
from incidentlab.operators.refresh import current_rows
from incidentlab.plans import drift, refresh
from incidentlab.session import job_folder
from incidentlab.sources.tables import incident_reports
from tests.conftest import assert_same_rows, duck_rows, rows_of


def test_refresh_matches_sql(spark, duck, sf_dir):
    assert_same_rows(rows_of(refresh.incident_refresh(spark, sf_dir)), duck_rows(duck, refresh.INCIDENT_REFRESH_SQL), 0)


def test_refresh_in_parts_equals_rebuild(spark, small_dir):
    raw = incident_reports(spark, small_dir)
    folder, whole = job_folder(spark, "refresh_test"), job_folder(spark, "refresh_test")
    refresh.refresh_incidents(raw.where("updated_on LIKE '%/2023 %'"), folder)
    refresh.refresh_incidents(raw, folder)
    refresh.refresh_incidents(raw, whole)
    state = lambda f: sorted((r.id, r.updated_ts, r.arrest or "") for r in current_rows(spark, f"{f}/incidents").collect())
    assert state(folder) == state(whole)
    assert len(state(whole)) == raw.select("id").distinct().count()

    written = spark.read.parquet(f"{whole}/incidents").count()
    again = refresh.refresh_incidents(raw, whole).collect()
    assert all(r.inserted == r.revised == 0 for r in again)
    assert spark.read.parquet(f"{whole}/incidents").count() == written


def test_unreadable_times_are_set_aside(spark, small_dir):
    raw = incident_reports(spark, small_dir).limit(3).withColumn("updated_on", refresh.F.lit("soon"))
    folder = job_folder(spark, "refresh_test")
    assert refresh.refresh_incidents(raw, folder).count() == 0
    assert spark.read.parquet(f"{folder}/unreadable_counts").first().records == 3


def test_category_drift_matches_sql(spark, duck, sf_dir):
    got = rows_of(drift.category_drift(spark, sf_dir))
    assert_same_rows([r[:7] for r in got], duck_rows(duck, drift.CATEGORY_DRIFT_SQL), (0, 1))
    assert all(r[8] == (r[7] < 0.05) for r in got if abs(r[7] - 0.05) > 1e-4)


@pytest.mark.parametrize("freedom", [1, 2, 3, 4, 9, 30])
def test_chi_squared_tail_equals_integral(freedom):
    density = lambda x: math.exp((freedom / 2 - 1) * math.log(x) - x / 2 - freedom / 2 * math.log(2) - math.lgamma(freedom / 2))
    for statistic in (0.5, 4.0, 25.0):
        step = 0.002
        area = sum(density(statistic + (i + 0.5) * step) for i in range(100_000)) * step
        assert chi_squared_tail(statistic, freedom) == pytest.approx(area, abs=1e-6)


def test_no_category_drift_without_enough_values(spark):
    rows = [("one", "x", i % 2 == 0) for i in range(40)] + [("few", "xy"[i % 2], i > 4) for i in range(40)] + [("few", None, True)]
    rows += [("moved", "x" if i % 2 else "y", bool(i % 2)) for i in range(40)]
    got = {(r.feature, r.value): r for r in category_shift(spark.createDataFrame(rows, "feature string, value string, current boolean")).collect()}
    assert len(got) == 5
    assert all((r.statistic, r.p_value, r.drift_detected) == (0.0, 1.0, False) for (f, _), r in got.items() if f != "moved")
    assert got["moved", "x"].statistic == pytest.approx(40) and got["moved", "x"].drift_detected
