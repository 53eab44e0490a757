"""Streaming jobs.  Each ``*_stream`` function runs until the input is consumed and
can be run again with the same folders to resume; the ``(spark, data_dir)``
jobs run one pass into a new folder and return the final table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.operators import scoring
from incidentlab.session import job_folder
from incidentlab.sources import ingest
from incidentlab.sources.tables import table_path
from incidentlab.streaming.common import (
    as_event_time, as_wall_clock, batch_sink, file_stream, latest_per_key, read_batches,
    run_until_idle, state_of_counts,
)

WATERMARK = "30 minutes"


# Incident ingest ---------------------------------------------------------------------------

def ingest_stream(spark: SparkSession, source: str, out_dir: str) -> None:
    """Typed rows to ``out_dir/incidents``, rejects to ``out_dir/quarantine``, per batch."""
    stream = file_stream(spark, source)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted, quarantined = ingest.ingest(ingest.normalize_columns(batch))
        accepted.write.mode("overwrite").parquet(f"{out_dir}/incidents/batch={batch_id}")
        quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    run_until_idle(stream.writeStream.foreachBatch(write)
                   .option("checkpointLocation", f"{out_dir}/_checkpoint"))


def incident_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "incident_stream_ingest")
    ingest_stream(spark, table_path(data_dir, "incident_reports"), out)
    return spark.read.parquet(f"{out}/incidents").select(*preset.RAW_COLUMNS, "incident_ts",
                                                          "updated_ts")


# Request scoring ---------------------------------------------------------------------------

SCORED_COLUMNS = ["request_id", "received_at", "endpoint", "errors", "model_version",
                  "cluster_id", "cluster_label", "risk_level", "pattern_description"]


def scoring_stream(spark: SparkSession, requests: str, models: str, out_dir: str) -> None:
    """Score arriving requests; the model table is re-read for every micro-batch."""
    stream = (file_stream(spark, requests)
              .withColumn("_et", as_event_time(F.col("received_at")))
              .withWatermark("_et", WATERMARK)
              .dropDuplicates(["request_id", "_et"])
              .drop("_et"))

    def write(batch: DataFrame, batch_id: int) -> None:
        model_table = spark.read.parquet(models)
        geo = scoring.score_geographic(batch.where(F.col("endpoint") == "geographic"), model_table)
        tmp = scoring.score_temporal(batch.where(F.col("endpoint") == "temporal"), model_table)
        geo = geo.select("request_id", "received_at", F.lit("geographic").alias("endpoint"),
                         "errors", "model_version", "cluster_id", "cluster_label", "risk_level",
                         F.lit(None).cast("string").alias("pattern_description"))
        tmp = tmp.select("request_id", "received_at", F.lit("temporal").alias("endpoint"),
                         "errors", "model_version", "cluster_id", "cluster_label",
                         F.lit(None).cast("string").alias("risk_level"), "pattern_description")
        scored = geo.unionByName(tmp).withColumn("scored_at", F.current_timestamp()).persist()
        scored.where(F.size("errors") == 0).write.mode("overwrite").parquet(
            f"{out_dir}/accepted/batch={batch_id}")
        scored.where(F.size("errors") > 0).write.mode("overwrite").parquet(
            f"{out_dir}/rejected/batch={batch_id}")
        scored.unpersist()

    run_until_idle(stream.writeStream.foreachBatch(write)
                   .option("checkpointLocation", f"{out_dir}/_checkpoint"))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "stream_scoring")
    scoring_stream(spark, table_path(data_dir, "score_requests"),
                   table_path(data_dir, "cluster_models"), out)
    parts = [spark.read.parquet(f"{out}/{s}") for s in ("accepted", "rejected")]
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    # A retry arriving in a later batch than its first copy is dropped by the
    # stream's deduplication state; keep the earliest arrival per request.
    return scoring.first_arrival(both.select(*SCORED_COLUMNS))


# Request-log metrics ------------------------------------------------------------------------

def _log_stream(spark: SparkSession, source: str) -> DataFrame:
    return (file_stream(spark, source)
            .withColumn("_et", as_event_time(F.col("ts")))
            .withWatermark("_et", WATERMARK))


def _upsert_run(agg: DataFrame, out_dir: str) -> None:
    with state_of_counts(agg.sparkSession):
        run_until_idle(agg.writeStream.outputMode("update").foreachBatch(batch_sink(f"{out_dir}/rows"))
                       .option("checkpointLocation", f"{out_dir}/_checkpoint"))


def _requests_by_minute(log: DataFrame) -> DataFrame:
    """Requests of each minute, endpoint and cluster; ``_et`` holds the event time."""
    agg = log.groupBy(F.window("_et", "1 minute").alias("w"), "endpoint", "cluster_id").agg(
        F.count(F.lit(1)).alias("requests"))
    return agg.select(as_wall_clock(F.col("w.start")).alias("window_start"), "endpoint",
                      "cluster_id", "requests")


def request_rate_stream(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write each window to ``out_dir/rows`` once, after the watermark has passed it.

    Returns these and the windows that are still open, which are counted from the end of the log.
    """
    closed = _requests_by_minute(_log_stream(spark, source))
    with state_of_counts(spark):
        run_until_idle(closed.writeStream.outputMode("append")
                       .foreachBatch(batch_sink(f"{out_dir}/rows"))
                       .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    rows = read_batches(spark, f"{out_dir}/rows", "window_start timestamp_ntz, endpoint string, "
                        "cluster_id int, requests bigint").drop("batch")
    # Windows close in order, so those after the last closed one are the open ones.
    last = rows.agg(F.max("window_start").cast("string")).first()[0]
    log = spark.read.parquet(source)
    if last is not None:
        log = log.where(F.col("ts") >= F.lit(last).cast("timestamp_ntz") + F.expr("INTERVAL 1 MINUTE"))
    return rows.unionByName(_requests_by_minute(log.withColumn("_et", as_event_time(F.col("ts")))))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests a second of each minute, endpoint and predicted cluster."""
    rows = request_rate_stream(spark, table_path(data_dir, "request_log"),
                               job_folder(spark, "request_rate"))
    return rows.withColumn("rate", F.col("requests") / F.lit(60.0))


def latency_stream(spark: SparkSession, source: str, out_dir: str) -> None:
    s = _log_stream(spark, source)
    edges = preset.LATENCY_BUCKETS
    agg = s.groupBy(F.window("_et", "1 minute").alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("latency_s") <= e).alias(f"le{i}") for i, e in enumerate(edges)])
    _upsert_run(agg.select(as_wall_clock(F.col("w.start")).alias("window_start"), "endpoint",
                           "total", *[f"le{i}" for i in range(len(edges))]), out_dir)


def bucket_quantile(q: float, total: F.Column, cum: list[F.Column], edges: list[float]) -> F.Column:
    """Linear interpolation inside cumulative histogram buckets; +Inf bucket gives the last edge."""
    rank = F.lit(q) * total
    expr = F.lit(edges[-1])
    for i in reversed(range(len(edges))):
        lower = 0.0 if i == 0 else edges[i - 1]
        below = F.lit(0) if i == 0 else cum[i - 1]
        count = cum[i] - below
        est = F.lit(lower) + F.lit(edges[i] - lower) * (rank - below) / count
        expr = F.when(cum[i] >= rank, est).otherwise(expr)
    return expr


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "latency_quantiles")
    latency_stream(spark, table_path(data_dir, "request_log"), out)
    edges = preset.LATENCY_BUCKETS
    cols = ", ".join(f"le{i} bigint" for i in range(len(edges)))
    rows = read_batches(spark, f"{out}/rows",
                        f"window_start timestamp_ntz, endpoint string, total bigint, {cols}")
    final = latest_per_key(rows, ["window_start", "endpoint"])
    cum = [F.col(f"le{i}") for i in range(len(edges))]
    return final.select("window_start", "endpoint", "total",
                        *[bucket_quantile(q, F.col("total"), cum, edges).alias(n)
                          for q, n in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))])


def drift_events_stream(spark: SparkSession, source: str, out_dir: str) -> None:
    s = _log_stream(spark, source)
    ev = s.select("_et", F.explode("drifted_features").alias("feature"))
    agg = ev.groupBy(F.window("_et", "5 minutes").alias("w"), "feature").agg(
        F.count(F.lit(1)).alias("detections"))
    _upsert_run(agg.select(as_wall_clock(F.col("w.start")).alias("window_start"), "feature",
                           "detections"), out_dir)


def drift_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "drift_event_counts")
    drift_events_stream(spark, table_path(data_dir, "request_log"), out)
    rows = read_batches(spark, f"{out}/rows",
                        "window_start timestamp_ntz, feature string, detections bigint")
    return latest_per_key(rows, ["window_start", "feature"]).select(
        "window_start", "feature", "detections")
