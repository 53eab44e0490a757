"""Delivered files against Python's own CSV reader, and histories against their DuckDB statement."""

import csv
from collections import Counter

import pytest

from incidentlab import preset
from incidentlab.plans import deliveries, hotspots
from incidentlab.sources.deliveries import read_deliveries
from incidentlab.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, rows_of


def read_plainly(lines):
    """Records by line_id and counts of unreadable lines, one line at a time."""
    name = lambda x: x.strip().lower().replace(" ", "_")
    header = {r.delivery_file: [name(x) for x in next(csv.reader([r.line]))] for r in lines if r.line_no == 1}
    good, bad = {}, Counter()
    for r in lines:
        if r.line_no == 1:
            continue
        fields, names = next(csv.reader([r.line]), []), header[r.delivery_file]
        row = dict(zip(names, fields))
        if len(fields) != len(names):
            bad[r.delivery_file, "field count"] += 1
        elif not row["id"].isdigit():
            bad[r.delivery_file, "id"] += 1
        elif not row["case_number"] or not row["updated_on"]:
            bad[r.delivery_file, "updated_on" if row["case_number"] else "case_number"] += 1
        else:
            good[r.line_id] = row
    return good, bad


def test_deliveries_match_a_plain_reader(spark, small_dir):
    good, bad = read_plainly(read_table(spark, small_dir, "delivered_lines").collect())
    got = {r.line_id: r for r in deliveries.delivery_ingest(spark, small_dir).collect()}
    assert got.keys() == good.keys() and bad
    for key, want in good.items():
        for c in ("case_number", "primary_type", "description", "location_description", "arrest", "updated_on"):
            assert got[key][c] == (want[c] or None)
        assert got[key].id == int(want["id"])
        assert got[key].beat == (int(want["beat"]) if want["beat"] else None)
        assert got[key].latitude == (float(want["latitude"]) if want["latitude"] else None)
    report = deliveries.quarantine_report(spark, small_dir).collect()
    assert {(r.delivery_file, r.reason): r.records for r in report} == bad


def test_quotes_and_headers(spark):
    schema = "line_id bigint, delivery_file string, line_no bigint, line string"
    head = ",".join(preset.RAW_COLUMNS)
    row = '7,"A ""b"", c",' + ",".join([""] * 16) + ",now,,," + '""'
    accepted, rejected = read_deliveries(spark.createDataFrame(
        [(1, "a", 1, head), (2, "a", 2, row), (3, "a", 3, None), (4, "b", 2, row)], schema))
    assert [(r.id, r.case_number, r.updated_on, r.location) for r in accepted.collect()] == [(7, 'A "b", c', "now", None)]
    assert sorted((r.line_id, r.reason) for r in rejected.collect()) == [(3, "field count"), (4, "field count")]
    with pytest.raises(ValueError, match="lacks or repeats"):
        read_deliveries(spark.createDataFrame([(1, "a", 1, head.replace("beat", "Ward "))], schema))


def test_each_line_is_split_once(spark):
    lines = spark.createDataFrame([("a", 1, ",".join(preset.RAW_COLUMNS))], "delivery_file string, line_no bigint, line string")
    for rows in read_deliveries(lines):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 2  # once for headers, once for the other lines


def test_arrest_status_history(spark, duck, sf_dir):
    got = rows_of(deliveries.arrest_status_history(spark, sf_dir))
    assert_same_rows(got, duck_rows(duck, deliveries.ARREST_STATUS_HISTORY_SQL), (0, 1))


def test_cluster_drift_alerts(spark, duck, sf_dir):
    got = rows_of(hotspots.cluster_drift_alerts(spark, sf_dir))
    assert_same_rows(got, duck_rows(duck, hotspots.CLUSTER_DRIFT_ALERTS_SQL), (0, 1))
