"""Descriptive jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from incidentlab.plans import descriptive as d
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("kpi_summary", d.KPI_SUMMARY_SQL, None),
    ("top_categories", d.TOP_CATEGORIES_SQL, (0, 1)),
    ("top_types_with_others", d.TOP_TYPES_WITH_OTHERS_SQL, 0),
    ("yearly_counts", d.YEARLY_COUNTS_SQL, 0),
    ("time_histograms", d.TIME_HISTOGRAMS_SQL, (0, 1)),
    ("day_hour_matrix", d.DAY_HOUR_MATRIX_SQL, (0, 1)),
    ("monthly_profile", d.MONTHLY_PROFILE_SQL, 0),
    ("category_shares", d.CATEGORY_SHARES_SQL, (0, 1)),
    ("ranked_arrest_rates", d.RANKED_ARREST_RATES_SQL, (0, 1)),
    ("rates_by_dimension", d.RATES_BY_DIMENSION_SQL, (0, 1)),
    ("peak_periods", d.PEAK_PERIODS_SQL, 0),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, sf_dir, name, sql, key):
    got = rows_of(getattr(d, name)(spark, sf_dir))
    want = duck_rows(duck, sql)
    assert_same_rows(got, want, key)
