"""Jobs over the deployed cluster models: sizes, profiles, cards and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.functions import coerce_flag
from incidentlab.operators import evaluation
from incidentlab.operators.assign import assign, centroids
from incidentlab.operators.cleaning import with_severity
from incidentlab.operators.distance_field import silhouette_of_all
from incidentlab.operators.features import with_temporal_vector
from incidentlab.operators.incidents import valid_incidents
from incidentlab.operators.incidents_sql import with_incidents
from incidentlab.session import cut_lineage, job_folder
from incidentlab.sources.tables import cluster_models, incident_reports, severity_scale

GEO = ["latitude", "longitude"]


def geo_labelled(spark: SparkSession, data_dir: str, keep: list[str],
                 version: str = preset.DEPLOYED_VERSION) -> DataFrame:
    """Valid incidents labelled with the nearest geographic centroid of ``version``."""
    cents = centroids(cluster_models(spark, data_dir), version, "geographic")
    valid = valid_incidents(incident_reports(spark, data_dir), keep=keep)
    return assign(valid, GEO, cents, "cluster_id", dist="d2")


def temporal_labelled(spark: SparkSession, data_dir: str,
                      version: str = preset.DEPLOYED_VERSION) -> DataFrame:
    cents = centroids(cluster_models(spark, data_dir), version, "temporal")
    vec = with_temporal_vector(valid_incidents(incident_reports(spark, data_dir), keep=[]))
    return assign(vec, preset.TEMPORAL_VECTOR, cents, "cluster_id")


def _mode(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(group).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias(out))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = geo_labelled(spark, data_dir, [])
    counts = lab.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("cluster_id", "n",
                         (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy()))
                         .alias("percent"))


def cluster_drift_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Each deployed cluster's share of incidents by month, with an alert where it moved by more than ``threshold``.

    A month is compared with the calendar month before it, and left out if that has no incidents.
    """
    ids = [i for i, _ in centroids(cluster_models(spark, data_dir), preset.DEPLOYED_VERSION, "geographic")]
    cells = geo_labelled(spark, data_dir, []).groupBy(
        F.trunc("incident_ts", "month").alias("month"), "cluster_id").agg(F.count("*").alias("n"))
    months = cells.groupBy("month").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("cluster_id", "n"))).alias("held"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("total").alias("total_before"),
                           F.col("held").alias("held_before"))
    rows = months.join(before, "month").withColumn("cluster_id", F.explode(F.array(*map(F.lit, ids))))
    count = lambda held: F.coalesce(F.try_element_at(held, F.col("cluster_id")), F.lit(0))
    rows = rows.select("month", "cluster_id", count("held").alias("n"), (count("held") / F.col("total")).alias("share"),
                       (count("held_before") / F.col("total_before")).alias("previous_share"))
    change = F.col("share") - F.col("previous_share")
    return rows.withColumn("change", change).withColumn("alert", F.abs("change") > threshold)


def risk_profile(lab: DataFrame, scale: DataFrame, cluster_ids: list[int]) -> DataFrame:
    """Size, dominant offence, mean severity, arrest rate and risk of each of ``cluster_ids``."""
    scored = with_severity(lab, scale)
    stats = scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("severity").alias("sev"),
        F.avg(coerce_flag(F.col("arrest")).cast("double")).alias("rate"))
    dom = _mode(scored, "cluster_id", "primary_type", "dominant_type")
    ids = lab.sparkSession.createDataFrame([(cid,) for cid in cluster_ids], "cluster_id int")
    out = ids.join(stats, "cluster_id", "left").join(dom, "cluster_id", "left")
    sev = F.coalesce(F.col("sev"), F.lit(0.0))
    return out.select(
        "cluster_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("dominant_type", F.lit("UNKNOWN")).alias("dominant_type"),
        F.round(sev, 3).alias("avg_severity"),
        F.round("rate", 3).alias("arrest_rate"),
        F.when(sev >= 7, "HIGH").when(sev >= 4, "MEDIUM").otherwise("LOW").alias("risk_level"))


def cluster_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk profile of every cluster of the deployed geographic model."""
    cents = centroids(cluster_models(spark, data_dir), preset.DEPLOYED_VERSION, "geographic")
    return risk_profile(geo_labelled(spark, data_dir, ["primary_type", "arrest"]),
                        severity_scale(spark, data_dir), [cid for cid, _ in cents])


def explore_hotspots(lab: DataFrame, primary_type: str | None = None) -> DataFrame:
    if primary_type is not None:
        lab = lab.where(F.col("primary_type") == primary_type)
    stats = lab.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(coerce_flag(F.col("arrest")).cast("double")).alias("arrest_rate"))
    peak = _mode(lab, "cluster_id", "hour", "peak_hour")
    top = _mode(lab, "cluster_id", "primary_type", "top_type")
    out = stats.join(peak, "cluster_id", "left").join(top, "cluster_id", "left")
    w = Window.orderBy(F.desc("n"), F.asc("cluster_id"))
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "cluster_id", "n",
                      F.col("peak_hour").cast("int"), "top_type", "arrest_rate")


def hotspot_explorer(spark: SparkSession, data_dir: str,
                     primary_type: str | None = None) -> DataFrame:
    """Per-cluster size, peak hour, dominant offence and arrest rate, largest first."""
    return explore_hotspots(geo_labelled(spark, data_dir, ["primary_type", "arrest"]),
                            primary_type)


def hotspot_cards(spark: SparkSession, data_dir: str, top: int = 4) -> DataFrame:
    """Display text for the largest hotspot clusters."""
    ex = hotspot_explorer(spark, data_dir).where(F.col("rank") <= top)
    end = F.pmod(F.col("peak_hour") + 2, F.lit(24))
    return ex.select(
        "rank", "cluster_id",
        F.format_string("Cluster %d", F.col("cluster_id")).alias("title"),
        F.format_string("%02d:00 – %02d:00", F.col("peak_hour"), end).alias("peak_window"),
        "top_type",
        F.concat(F.bround(F.col("arrest_rate") * 100, 0).cast("bigint").cast("string"),
                 F.lit("%")).alias("arrest_text"),
        F.format_number(F.col("n"), 0).alias("count_text"))


def cluster_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = temporal_labelled(spark, data_dir)
    day = F.when(F.col("weekday") >= 5, "Weekend").otherwise("Weekday")
    return lab.groupBy("cluster_id", day.alias("day_type")).agg(F.count(F.lit(1)).alias("n"))


def cluster_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = temporal_labelled(spark, data_dir)
    counts = lab.groupBy("cluster_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    clusters = counts.select("cluster_id").distinct()
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    grid = clusters.crossJoin(F.broadcast(hours))
    full = grid.join(counts, ["cluster_id", "hour"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("cluster_id"))
    return full.select("cluster_id", "hour", "n",
                       F.when(total > 0, F.col("n") / total).otherwise(0.0).alias("share"))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = geo_labelled(spark, data_dir, []).persist()
    stats = lab.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cluster_id").alias("k")).first()
    sil = evaluation.silhouette(lab, GEO, "cluster_id") if stats["k"] >= 2 else None
    lab.unpersist()
    return spark.createDataFrame([(stats["n"], stats["k"], sil)],
                                 "n bigint, clusters int, silhouette double")


def silhouette_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = geo_labelled(spark, data_dir, [])
    return evaluation.silhouette_ranked(lab, GEO, "cluster_id").select(
        "case_number", "cluster_id", "silhouette", "position")


def incident_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each valid incident fits its hotspot; low values lie between hotspots."""
    return silhouette_of_all(cut_lineage(geo_labelled(spark, data_dir, []).select("case_number", "cluster_id", *GEO)), *GEO, "cluster_id")


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = geo_labelled(spark, data_dir, []).persist()
    res = evaluation.davies_bouldin(lab, GEO, "cluster_id")
    lab.unpersist()
    return spark.createDataFrame([(res["clusters"], res["davies_bouldin"])],
                                 "clusters int, davies_bouldin double")


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = geo_labelled(spark, data_dir, [])
    res = evaluation.calinski_harabasz(lab, GEO, "cluster_id")
    return spark.createDataFrame([(res["n"], res["clusters"], res["calinski_harabasz"])],
                                 "n bigint, clusters int, calinski_harabasz double")


def model_metrics(lab: DataFrame, cols: list[str], label: str, d2: str | None) -> dict:
    lab = lab.persist()
    n = lab.count()
    db = evaluation.davies_bouldin(lab, cols, label)["davies_bouldin"]
    ch = evaluation.calinski_harabasz(lab, cols, label)["calinski_harabasz"]
    sil = evaluation.silhouette(lab, cols, label)
    inertia = evaluation.inertia_to(lab, d2) if d2 else None
    lab.unpersist()
    def rnd(v, d):
        return None if v is None else round(v, d)
    return {"n": n, "silhouette": sil, "davies_bouldin": rnd(db, 6),
            "calinski_harabasz": rnd(ch, 6), "inertia": rnd(inertia, 2)}


def cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every deployed geographic model version on current incidents."""
    models = cluster_models(spark, data_dir)
    versions = sorted(r[0] for r in models.where(F.col("model_kind") == "geographic")
                      .select("model_version").distinct().collect())
    valid = valid_incidents(incident_reports(spark, data_dir), keep=[]).select(
        "case_number", *GEO).persist()
    rows = []
    for v in versions:
        lab = assign(valid, GEO, centroids(models, v, "geographic"), "cluster_id", dist="d2")
        m = model_metrics(lab, GEO, "cluster_id", "d2")
        rows.append((v, m["n"], m["silhouette"], m["davies_bouldin"], m["calinski_harabasz"],
                     m["inertia"]))
    valid.unpersist()
    out = spark.createDataFrame(rows, "model_version string, n bigint, silhouette double, "
                                      "davies_bouldin double, calinski_harabasz double, "
                                      "inertia double")
    path = job_folder(spark, "cluster_metrics")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Statements of the same results over DuckDB views, used to check the jobs.
_GEO_LABELS = """
, cents AS (SELECT DISTINCT cluster_id, centroid FROM cluster_models
            WHERE model_version = 'm3' AND model_kind = 'geographic'),
labelled AS (
  SELECT v.*, arg_min(c.cluster_id, ((v.latitude - c.centroid[1]) ** 2
         + (v.longitude - c.centroid[2]) ** 2, c.cluster_id)) AS cluster_id
  FROM valid_incidents v CROSS JOIN cents c GROUP BY ALL)"""

_TEMPORAL_LABELS = """
, tcents AS (SELECT DISTINCT cluster_id, centroid FROM cluster_models
             WHERE model_version = 'm3' AND model_kind = 'temporal'),
vec AS (SELECT case_number, hour, weekday,
        [sin(2*pi()*hour/24), cos(2*pi()*hour/24), sin(2*pi()*weekday/7),
         cos(2*pi()*weekday/7), sin(2*pi()*month/12), cos(2*pi()*month/12),
         CASE WHEN weekday >= 5 THEN 1.0 ELSE 0.0 END] AS x FROM valid_incidents),
tlabelled AS (
  SELECT v.case_number, v.hour, v.weekday,
         arg_min(c.cluster_id, (list_sum(list_transform(range(1, 8),
           lambda i: (v.x[i] - c.centroid[i]) ** 2)), c.cluster_id)) AS cluster_id
  FROM vec v CROSS JOIN tcents c GROUP BY ALL)"""

CLUSTER_SIZES_SQL = with_incidents(_GEO_LABELS + """
SELECT cluster_id, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM labelled GROUP BY 1""")

CLUSTER_DRIFT_ALERTS_SQL = with_incidents(_GEO_LABELS + """
, m AS (SELECT CAST(date_trunc('month', incident_ts) AS DATE) AS month, cluster_id FROM labelled),
grid AS (SELECT month, total, c.cluster_id FROM (SELECT month, count(*) AS total FROM m GROUP BY 1), cents c),
shares AS (SELECT g.month, g.cluster_id, count(m.month) AS n, count(m.month) / any_value(g.total) AS share
           FROM grid g LEFT JOIN m ON g.month = m.month AND g.cluster_id = m.cluster_id GROUP BY 1, 2)
SELECT a.month, a.cluster_id, a.n, a.share, b.share AS previous_share, a.share - b.share AS change,
       abs(a.share - b.share) > 0.05 AS alert
FROM shares a JOIN shares b ON a.cluster_id = b.cluster_id AND a.month = b.month + INTERVAL 1 MONTH""")

CLUSTER_RISK_PROFILE_SQL = with_incidents(_GEO_LABELS + """
, s AS (SELECT l.cluster_id, count(*) AS n, avg(coalesce(sc.score, 2)) AS sev,
        avg(CAST(l.arrest_flag AS DOUBLE)) AS rate
        FROM labelled l LEFT JOIN severity_scale sc ON l.primary_type = sc.primary_type
        GROUP BY 1),
t AS (SELECT cluster_id, primary_type FROM (SELECT cluster_id, primary_type,
      row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, primary_type) AS r
      FROM labelled WHERE primary_type IS NOT NULL GROUP BY 1, 2) WHERE r = 1)
SELECT c.cluster_id, coalesce(s.n, 0) AS n, coalesce(t.primary_type, 'UNKNOWN') AS dominant_type,
       round(coalesce(s.sev, 0.0), 3) AS avg_severity, round(s.rate, 3) AS arrest_rate,
       CASE WHEN coalesce(s.sev, 0) >= 7 THEN 'HIGH' WHEN coalesce(s.sev, 0) >= 4 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM cents c LEFT JOIN s USING (cluster_id) LEFT JOIN t USING (cluster_id)""")

HOTSPOT_EXPLORER_SQL = with_incidents(_GEO_LABELS + """
, s AS (SELECT cluster_id, count(*) AS n, avg(CAST(arrest_flag AS DOUBLE)) AS arrest_rate
        FROM labelled GROUP BY 1),
h AS (SELECT cluster_id, hour FROM (SELECT cluster_id, hour, row_number() OVER (
      PARTITION BY cluster_id ORDER BY count(*) DESC, hour) AS r FROM labelled GROUP BY 1, 2)
      WHERE r = 1),
t AS (SELECT cluster_id, primary_type FROM (SELECT cluster_id, primary_type,
      row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, primary_type) AS r
      FROM labelled WHERE primary_type IS NOT NULL GROUP BY 1, 2) WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, cluster_id) AS INT) AS rank, cluster_id, n,
       h.hour AS peak_hour, t.primary_type AS top_type, arrest_rate
FROM s LEFT JOIN h USING (cluster_id) LEFT JOIN t USING (cluster_id)""")

CLUSTER_WEEKEND_SPLIT_SQL = with_incidents(_TEMPORAL_LABELS + """
SELECT cluster_id, CASE WHEN weekday >= 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS n FROM tlabelled GROUP BY 1, 2""")

CLUSTER_HOUR_HEATMAP_SQL = with_incidents(_TEMPORAL_LABELS + """
, g AS (SELECT DISTINCT cluster_id, CAST(h.range AS INT) AS hour FROM tlabelled, range(24) h),
c AS (SELECT cluster_id, hour, count(*) AS n FROM tlabelled GROUP BY 1, 2)
SELECT g.cluster_id, g.hour, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.cluster_id) AS share
FROM g LEFT JOIN c USING (cluster_id, hour)""")
