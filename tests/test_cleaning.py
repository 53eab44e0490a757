"""Cleaning jobs against their DuckDB statements, plus hand-built edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from incidentlab.functions import coerce_flag, parse_incident_time
from incidentlab.plans import cleaning as c
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("dedup_cases", c.DEDUP_CASES_SQL, 1),
    ("impute_coordinates", c.IMPUTE_COORDINATES_SQL, 0),
    ("impute_areas", c.IMPUTE_AREAS_SQL, 0),
    ("coerce_flags", c.COERCE_FLAGS_SQL, None),
    ("calendar_features", c.CALENDAR_FEATURES_SQL, 0),
    ("label_vocabulary", c.LABEL_VOCABULARY_SQL, (0, 1)),
    ("severity_bands", c.SEVERITY_BANDS_SQL, 0),
    ("most_recent_incidents", c.MOST_RECENT_INCIDENTS_SQL, (1, 2, 4)),
    ("recent_window", c.RECENT_WINDOW_SQL, 0),
    ("feature_build", c.FEATURE_BUILD_SQL, 0),
    ("minmax_apply", c.MINMAX_APPLY_SQL, 0),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[x[0] for x in CASES])
def test_matches_sql(spark, duck, sf_dir, name, sql, key):
    got = rows_of(getattr(c, name)(spark, sf_dir))
    want = duck_rows(duck, sql)
    if name == "most_recent_incidents":
        got = [r[1:] for r in got]
        want = [r[1:] for r in want]
        key = (0, 1, 3)
    assert_same_rows(got, want, key)


def test_null_profile(spark, duck, sf_dir):
    got = [(r[0], r[1], r[3], r[4]) for r in rows_of(c.null_profile(spark, sf_dir))]
    assert_same_rows(got, duck_rows(duck, c.NULL_PROFILE_SQL), 1)


def test_time_parsing_edge_cases(spark):
    texts = ["05/15/2024 08:30:00 AM", " 05/15/2024 08:30:00 PM ", "\t12/01/2023 12:00:00 AM",
             "01/02/2024 00:30:00 AM", "01/02/2024 00:30:00 PM", "01/02/2024 13:30:00 PM",
             "02/30/2023 10:00:00 AM", "2024-03-01 23:59:59", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_incident_time(F.col("d")).cast("string")).collect()]
    assert got == ["2024-05-15 08:30:00", "2024-05-15 20:30:00", "2023-12-01 00:00:00",
                   "2024-01-02 00:30:00", None, None, None, "2024-03-01 23:59:59",
                   None, None, None]


def test_flag_rule(spark):
    texts = [" TRUE ", "\ttrue", "1", "yes", "0", "False", "", None, "true\n"]
    df = spark.createDataFrame([(t,) for t in texts], "f string")
    got = [r[0] for r in df.select(coerce_flag(F.col("f"))).collect()]
    assert got == [True, True, True, False, False, False, False, False, True]


def test_seeded_sample_is_exact_and_stable(spark, sf_dir):
    a = c.seeded_sample(spark, sf_dir, n=500)
    b = c.seeded_sample(spark, sf_dir, n=500)
    ka = sorted(r[0] for r in a.collect())
    assert len(ka) == len(set(ka)) == 500
    assert ka == sorted(r[0] for r in b.collect())
    other = sorted(r[0] for r in c.seeded_sample(spark, sf_dir, n=500, seed=7).collect())
    assert other != ka


def test_csv_export_round_trip(spark, sf_dir):
    row = c.incident_csv_export(spark, sf_dir).first()
    assert row["ok"] and row["columns_read"] == 22 and row["rows_read"] == row["rows_written"]


def test_time_parsing_ignores_session_zone(spark):
    # A wall-clock time inside a daylight-saving gap of a non-UTC zone.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03/10/2024 02:30:00 AM",), ("2024-03-10 02:30:00",)],
                                   "d string")
        got = [r[0] for r in df.select(parse_incident_time(F.col("d")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-03-10 02:30:00", "2024-03-10 02:30:00"]


def test_csv_export_keeps_empty_strings_and_nulls_apart(spark, tmp_path):
    from incidentlab.sources import csv_export

    rows = [("a", "", None), ("b", None, " x "), ("c", 'say "hi", é\n', "\t")]  # made up
    df = spark.createDataFrame(rows, "case_number string, one string, two string")
    assert csv_export.export_and_verify(spark, df, str(tmp_path / "out")).first()["ok"]
    back = spark.read.options(**csv_export._READ).csv(str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect())) == rows
