"""Density-based hotspot jobs: DBSCAN labels and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.operators import evaluation
from incidentlab.operators.dbscan import dbscan
from incidentlab.operators.incidents import valid_incidents
from incidentlab.session import cut_lineage, job_folder
from incidentlab.sources.tables import incident_reports


def _labels(spark: SparkSession, data_dir: str, eps: float, min_samples: int) -> str:
    valid = valid_incidents(incident_reports(spark, data_dir), keep=[]).select(
        "case_number", "latitude", "longitude")
    lab = dbscan(valid, eps, min_samples)
    path = job_folder(spark, "geo_dbscan")
    lab.write.mode("overwrite").parquet(path)
    return path


def geo_dbscan(spark: SparkSession, data_dir: str, eps: float = preset.DBSCAN_EPS,
               min_samples: int = preset.DBSCAN_MIN_SAMPLES) -> DataFrame:
    """DBSCAN hotspot labels of valid incidents (noise -1), written keyed by case number."""
    return spark.read.parquet(_labels(spark, data_dir, eps, min_samples))


def dbscan_summary(spark: SparkSession, data_dir: str, eps: float = preset.DBSCAN_EPS,
                   min_samples: int = preset.DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Clusters, noise count and share, and silhouette of clustered points."""
    lab = spark.read.parquet(_labels(spark, data_dir, eps, min_samples))
    stats = lab.agg(F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("k"),
                    F.count_if(F.col("cluster") == -1).alias("noise"),
                    F.count(F.lit(1)).alias("n")).first()
    clustered = stats["n"] - stats["noise"]
    sil = None
    if stats["k"] >= 2 and clustered > 100:
        valid = valid_incidents(incident_reports(spark, data_dir), keep=[]).select(
            "case_number", "latitude", "longitude")
        pts = cut_lineage(valid.join(lab.where(F.col("cluster") != -1), "case_number"))
        sil = evaluation.silhouette(pts, ["latitude", "longitude"], "cluster")
    out = spark.createDataFrame(
        [(int(stats["k"]), int(stats["noise"]),
          stats["noise"] / stats["n"] if stats["n"] else None, sil)],
        "n_clusters bigint, n_noise bigint, noise_fraction double, silhouette double")
    path = job_folder(spark, "dbscan_summary")
    out.withColumn("model", F.lit("dbscan")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("model")


def geo_ward(spark: SparkSession, data_dir: str, k: int = preset.WARD_K) -> DataFrame:
    """Ward clusters of every valid incident, with silhouette and Davies-Bouldin written."""
    from incidentlab.operators.ward import ward

    valid = valid_incidents(incident_reports(spark, data_dir), keep=[]).select(
        "case_number", "latitude", "longitude").persist()
    lab = ward(valid, k).persist()
    folder = job_folder(spark, "geo_ward")
    lab.select("case_number", "cluster").write.mode("overwrite").parquet(f"{folder}/labels")
    cols = ["latitude", "longitude"]
    sil = evaluation.silhouette(lab, cols, "cluster")
    db = evaluation.davies_bouldin(lab, cols, "cluster")["davies_bouldin"]
    spark.createDataFrame([("ward", sil, db)], "model string, silhouette double, "
                          "davies_bouldin double").write.mode("overwrite").parquet(
        f"{folder}/metrics")
    lab.unpersist()
    valid.unpersist()
    return spark.read.parquet(f"{folder}/labels")
