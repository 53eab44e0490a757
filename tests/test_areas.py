"""Area history, near repeats, map tiles, briefings and model reviews against SQL and plain versions."""

import datetime as dt
import random

import pytest

from incidentlab.operators.agreement import adjusted_rand
from incidentlab.operators.history import with_recent_history
from incidentlab.operators.near_repeats import near_repeat_counts
from incidentlab.plans import areas, model_review
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (areas.area_history_features, areas.AREA_HISTORY_FEATURES_SQL, 0),
    (areas.near_repeat_rates, areas.NEAR_REPEAT_RATES_SQL, 0),
    (areas.map_tiles, areas.MAP_TILES_SQL, (0, 1, 2)),
    (areas.district_briefing, areas.DISTRICT_BRIEFING_SQL, (0, 1)),
    (model_review.model_version_changes, model_review.MODEL_VERSION_CHANGES_SQL, (0, 2, 3)),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql, key):
    assert_same_rows(rows_of(job(spark, sf_dir)), duck_rows(duck, sql), key)


def made_events(n: int, seed: int) -> list[tuple]:
    """Invented events at few places and whole hours, so that ties, repeats and exact 30-day gaps occur."""
    draw, start = random.Random(seed), dt.datetime(2024, 1, 1)
    return [(i, draw.choice(["a", "a", "a", "b", None]), draw.randint(2, 10), start + dt.timedelta(hours=12 * draw.randint(0, 240)),
             draw.randint(0, 40) / 1000, draw.randint(0, 40) / 1000) for i in range(n)]


def test_history_equals_plain_version(spark):
    events = made_events(300, 1)
    df = spark.createDataFrame(events, "id int, area string, severity int, incident_ts timestamp_ntz, x double, y double")
    got = {r.id: (r.area_n, r.area_severity) for r in with_recent_history(df, "area", "severity").collect()}
    assert len(got) == len(events)
    for i, area, _, at, *_ in events:
        past = [e[2] for e in events if e[1] == area and dt.timedelta(0) < at - e[3] <= dt.timedelta(days=30)]
        want = (None, None) if area is None else (len(past), sum(past) / len(past) if past else None)
        assert got[i] == pytest.approx(want) if want[1] is not None else got[i] == want


@pytest.mark.parametrize("n", [60, 600])
def test_near_repeats_equal_plain_version(spark, n):
    events = made_events(n, 2)
    df = spark.createDataFrame(events, "id int, kind string, severity int, at timestamp_ntz, x double, y double")
    got = {r.kind: (r.n, r.near_repeats) for r in near_repeat_counts(df, "kind", "x", "y", "at", 0.0075, 7).collect()}
    want = {}
    for _, kind, _, at, x, y in events:
        if kind is not None:
            near = any(k == kind and dt.timedelta(0) < at - t <= dt.timedelta(days=7) and (x - u) ** 2 + (y - v) ** 2 <= 0.0075**2
                       for _, k, _, t, u, v in events)
            total, repeats = want.get(kind, (0, 0))
            want[kind] = (total + 1, repeats + near)
    assert got == want


def test_agreement_ignores_names(spark):
    table = spark.createDataFrame(
        [("same", 0, 5, 10), ("same", 1, 3, 20), ("split", 0, 0, 5), ("split", 0, 1, 5), ("split", 1, 0, 5), ("split", 1, 1, 5), ("one", 0, 0, 4)],
        "pair string, a int, b int, n bigint")
    got = {r.pair: r.agreement for r in adjusted_rand(table, ["pair"], "a", "b").collect()}
    assert got["same"] == got["one"] == 1.0
    assert got["split"] == pytest.approx((40 - 90 * 90 / 190) / (90 - 90 * 90 / 190))
