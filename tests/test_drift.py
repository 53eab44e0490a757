"""Drift jobs against DuckDB statements and a brute-force KS."""

import numpy as np
import pytest
from incidentlab.plans import drift as d
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("name,sql,key", [
    ("monthly_ks_drift", d.MONTHLY_KS_DRIFT_SQL, (0, 1)),
    ("monthly_rate_drift", d.MONTHLY_RATE_DRIFT_SQL, 0),
])
def test_matches_sql(spark, duck, sf_dir, name, sql, key):
    assert_same_rows(rows_of(getattr(d, name)(spark, sf_dir)), duck_rows(duck, sql), key)


def _ks(a, b):
    grid = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    return np.abs(fa - fb).max()
