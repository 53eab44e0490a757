"""The lasting incident table, brought up to date delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.functions import parse_incident_time
from incidentlab.operators.incidents_sql import with_incidents
from incidentlab.operators.refresh import apply_deliveries, current_rows
from incidentlab.session import job_folder
from incidentlab.sources.tables import incident_reports


def refresh_incidents(raw: DataFrame, folder: str) -> DataFrame:
    """Apply raw records to the table in `<folder>/incidents`; return what each month's delivery changed.

    Records whose update time can't be read are added to `<folder>/unreadable`, and their number to `<folder>/unreadable_counts`.
    """
    rows = raw.withColumn("updated_ts", parse_incident_time(F.col("updated_on")))
    unreadable = rows.where(F.col("updated_ts").isNull()).drop("updated_ts")
    unreadable.write.mode("append").parquet(f"{folder}/unreadable")
    unreadable.agg(F.count("*").alias("records")).write.mode("append").parquet(f"{folder}/unreadable_counts")
    return apply_deliveries(rows.where(F.col("updated_ts").isNotNull()), f"{folder}/incidents")


def incident_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lasting incident table from all deliveries in order, and report what each of them changed.

    The state after the last delivery, one row for each id, is written beside it.
    """
    folder = job_folder(spark, "incident_refresh")
    report = refresh_incidents(incident_reports(spark, data_dir), folder)
    current_rows(spark, f"{folder}/incidents").select(*preset.RAW_COLUMNS).write.parquet(f"{folder}/current")
    return report


INCIDENT_REFRESH_SQL = with_incidents("""
, d AS (SELECT id, CAST(date_trunc('month', updated_ts) AS DATE) AS month FROM parsed WHERE updated_ts IS NOT NULL),
f AS (SELECT id, min(month) AS first FROM d GROUP BY id),
c AS (SELECT month, count(*) AS delivered, count(DISTINCT id) FILTER (WHERE month = first) AS inserted,
             count(DISTINCT id) FILTER (WHERE month > first) AS revised FROM d JOIN f USING (id) GROUP BY month)
SELECT month, delivered, inserted, revised, delivered - inserted - revised AS skipped,
       CAST(sum(inserted) OVER (ORDER BY month) AS BIGINT) AS table_rows FROM c""")
