"""Review of a retrained hotspot model: where incidents move when it replaces the version before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators.agreement import adjusted_rand
from incidentlab.operators.assign import centroids, nearest
from incidentlab.operators.incidents import valid_incidents
from incidentlab.operators.incidents_sql import with_incidents
from incidentlab.operators.lookup import collect_bounded
from incidentlab.sources.tables import cluster_models, incident_reports

MAX_VERSIONS = 1_000


def model_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that each cluster hands to each cluster of the next version, and how far the versions agree.

    Incidents are read once: each gets its cluster in all versions, and only the counts are taken apart by version.
    """
    models = cluster_models(spark, data_dir).where("model_kind = 'geographic'")
    published = models.groupBy("model_version").agg(F.min("published_at").alias("at"))
    versions = [r.model_version for r in sorted(collect_bounded(published, MAX_VERSIONS, "model versions"),
                                                key=lambda r: (r["at"], r.model_version))]
    place = [F.col("latitude"), F.col("longitude")]
    labels = [nearest(place, centroids(models, v, "geographic"))["cluster_id"].alias(f"c{i}") for i, v in enumerate(versions)]
    steps = [F.struct(F.lit(new).alias("model_version"), F.lit(old).alias("previous_version"),
                      F.col(f"c{i}").alias("old_cluster"), F.col(f"c{i + 1}").alias("new_cluster"))
             for i, (old, new) in enumerate(zip(versions, versions[1:]))]
    if not steps:
        return spark.createDataFrame([], "model_version string, previous_version string, old_cluster int, new_cluster int, "
                                         "n bigint, share double, old_risk string, new_risk string, agreement double")

    valid = valid_incidents(incident_reports(spark, data_dir), keep=[])
    moves = valid.select(*labels).select(F.inline(F.array(*steps)))
    moves = moves.groupBy(*moves.columns).agg(F.count("*").alias("n"))
    held = moves.groupBy("model_version", "old_cluster").agg(F.sum("n").alias("held"))
    risks = models.groupBy("model_version", "cluster_id").agg(F.max("risk_level").alias("risk"))
    old_risks = risks.toDF("previous_version", "old_cluster", "old_risk")
    new_risks = risks.toDF("model_version", "new_cluster", "new_risk")
    return (moves.join(held, ["model_version", "old_cluster"])
                 .join(old_risks, ["previous_version", "old_cluster"], "left")
                 .join(new_risks, ["model_version", "new_cluster"], "left")
                 .join(adjusted_rand(moves, ["model_version"], "old_cluster", "new_cluster"), "model_version")
                 .select("model_version", "previous_version", "old_cluster", "new_cluster", "n",
                         (F.col("n") / F.col("held")).alias("share"), "old_risk", "new_risk", "agreement"))


MODEL_VERSION_CHANGES_SQL = with_incidents("""
, m AS (SELECT * FROM cluster_models WHERE model_kind = 'geographic'),
v AS (SELECT model_version, lag(model_version) OVER (ORDER BY min(published_at), model_version) AS previous_version
      FROM m GROUP BY model_version),
l AS (SELECT case_number, model_version, cluster_id FROM valid_incidents, m
      QUALIFY row_number() OVER (PARTITION BY case_number, model_version
        ORDER BY (latitude - centroid[1]) * (latitude - centroid[1]) + (longitude - centroid[2]) * (longitude - centroid[2]), cluster_id) = 1),
c AS (SELECT v.model_version, v.previous_version, a.cluster_id AS old_cluster, b.cluster_id AS new_cluster, count(*) AS n
      FROM v JOIN l a ON a.model_version = v.previous_version
      JOIN l b ON b.model_version = v.model_version AND b.case_number IS NOT DISTINCT FROM a.case_number GROUP BY ALL),
o AS (SELECT model_version, old_cluster, sum(n) AS n FROM c GROUP BY ALL),
w AS (SELECT model_version, new_cluster, sum(n) AS n FROM c GROUP BY ALL),
s AS (SELECT v.model_version, (SELECT sum(n * (n - 1) / 2) FROM c WHERE c.model_version = v.model_version) AS joint,
             (SELECT sum(n * (n - 1) / 2) FROM o WHERE o.model_version = v.model_version) AS a,
             (SELECT sum(n * (n - 1) / 2) FROM w WHERE w.model_version = v.model_version) AS b,
             (SELECT sum(n) * (sum(n) - 1) / 2 FROM c WHERE c.model_version = v.model_version) AS total FROM v)
SELECT c.model_version, c.previous_version, old_cluster, new_cluster, c.n, c.n / o.n AS share,
       p.risk_level AS old_risk, q.risk_level AS new_risk, (joint - a * b / total) / ((a + b) / 2 - a * b / total) AS agreement
FROM c JOIN o USING (model_version, old_cluster) JOIN s USING (model_version)
LEFT JOIN m p ON p.model_version = c.previous_version AND p.cluster_id = old_cluster
LEFT JOIN m q ON q.model_version = c.model_version AND q.cluster_id = new_cluster""")
