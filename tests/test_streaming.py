"""Streaming jobs equal their batch twins, survive restarts and match SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.plans import cleaning
from incidentlab.streaming import jobs, statements
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("name,sql,key", [
    ("request_rate", statements.REQUEST_RATE_SQL, (0, 1, 2)),
    ("latency_quantiles", statements.LATENCY_QUANTILES_SQL, (0, 1)),
    ("drift_event_counts", statements.DRIFT_EVENT_COUNTS_SQL, (0, 1)),
])
def test_matches_sql(spark, duck, sf_dir, name, sql, key):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, sf_dir)), duck_rows(duck, sql), key)


def test_multi_file_stream_equals_batch(spark, duck, sf_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    log = spark.read.parquet(os.path.join(sf_dir, "request_log.parquet"))
    # Three arriving files, in time order.
    for i, (lo, hi) in enumerate([("2024-11-01", "2024-11-20"), ("2024-11-20", "2024-12-10"),
                                  ("2024-12-10", "2025-01-01")]):
        (log.where((F.col("ts") >= lo) & (F.col("ts") < hi)).coalesce(1)
            .write.parquet(os.path.join(src, f"part{i}")))
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = os.path.join(src, "*")
    got = jobs.request_rate_stream(spark, files, out)
    closed = spark.read.parquet(f"{out}/rows")
    keys = ["window_start", "endpoint", "cluster_id"]
    assert 0 < closed.count() == closed.select(*keys).distinct().count() < got.count()
    want = duck_rows(duck, statements.REQUEST_RATE_SQL)
    assert_same_rows([r[:4] for r in rows_of(got.select("window_start", "endpoint", "cluster_id",
                                                        "requests"))],
                     [r[:4] for r in want], (0, 1, 2))


def test_ingest_stream_restart_does_not_repeat(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    path = os.path.join(sf_dir, "incident_reports.parquet")
    jobs.ingest_stream(spark, path, out)
    first = spark.read.parquet(f"{out}/incidents").count()
    jobs.ingest_stream(spark, path, out)  # restart on the same checkpoint: nothing new
    assert spark.read.parquet(f"{out}/incidents").count() == first
    batch = cleaning.incident_ingest(spark, sf_dir)
    streamed = jobs.incident_stream_ingest(spark, sf_dir)
    cols = ["id", "case_number", "updated_on", "incident_ts"]
    assert sorted(rows_of(batch.select(*cols)), key=str) == \
        sorted(rows_of(streamed.select(*cols)), key=str)


LOG = """id AS log_id, timestamp_ntz'2024-11-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS ts, '/geo' AS endpoint, 200 AS status,
         id / 60D AS latency_s, CAST(id % 3 AS int) AS cluster_id, array('hour') AS drifted_features"""
REQUESTS = """id AS request_id, timestamp_ntz'2024-11-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS received_at, 'geographic' AS endpoint,
              41.8D AS lat, -87.6D AS lon, 3 AS hour, 2 AS day_of_week, 5 AS month, false AS is_weekend"""
MODELS = """model_kind string, model_version string, published_at timestamp_ntz, cluster_id int, centroid array<double>, risk_level string,
            dominant_type string, avg_severity double, arrest_rate double, cluster_label string, pattern_description string"""

INCIDENTS = ", ".join(f"CAST({'id' if kind != 'string' else repr('x')} AS {kind}) AS {name}" for name, kind in preset.RAW_TYPES.items())


def score(spark, source, out):
    spark.createDataFrame([], MODELS).write.parquet(f"{out}-models")
    jobs.scoring_stream(spark, source, f"{out}-models", out)


@pytest.mark.parametrize("run,columns", [
    (score, REQUESTS),
    (jobs.latency_stream, LOG),
    (jobs.request_rate_stream, LOG),
    (jobs.drift_events_stream, LOG),
    (jobs.ingest_stream, INCIDENTS),
])
def test_small_files_share_a_micro_batch(spark, tmp_path, run, columns):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.sql(f"SELECT {columns} FROM range(60)").repartition(6).write.parquet(source)
    run(spark, source, out)
    batches = [f for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit()]
    assert len(batches) <= 2  # one with all rows, one that closes what the watermark has passed
