"""Jobs over delivered CSV files and over the revisions of delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.functions import coerce_flag, parse_incident_time
from incidentlab.operators.incidents_sql import parse_sql
from incidentlab.session import job_folder
from incidentlab.sources.csv_folder import read_csv_lines
from incidentlab.sources.deliveries import read_deliveries
from incidentlab.sources.ingest import write_typed
from incidentlab.sources.tables import incident_reports, read_table


def delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all delivered files as one typed incident table, and the lines that can't be read beside it."""
    accepted, quarantined = read_deliveries(read_table(spark, data_dir, "delivered_lines"))
    paths = write_typed(accepted, quarantined, job_folder(spark, "delivery_ingest"))
    return spark.read.parquet(paths["table"]).select(
        "line_id", "delivery_file", "id", "case_number", "incident_ts", "primary_type", "description",
        "location_description", "arrest", "beat", "latitude", "longitude", "updated_on")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each delivered file can't be read, by reason."""
    _, quarantined = read_deliveries(read_table(spark, data_dir, "delivered_lines"))
    return quarantined.groupBy("delivery_file", "reason").agg(F.count("*").alias("records"))


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write all CSV files under a folder as one typed incident table, and the records that can't be read, with counts, beside it.

    Files may be plain or gzip, differ in column order and in how they write names, and have line breaks in quoted fields.
    """
    # Joining lines to records takes a sort of all lines; headers, accepted and quarantined records each read the result.
    records = job_folder(spark, "csv_records")
    read_csv_lines(spark, folder).write.parquet(records)
    accepted, quarantined = read_deliveries(spark.read.parquet(records))
    paths = write_typed(accepted, quarantined, job_folder(spark, "load_csv_folder"))
    return spark.read.parquet(paths["table"])


def arrest_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a record's arrest status stayed the same over its revisions; the last one is open."""
    revisions = incident_reports(spark, data_dir).select(
        "id", parse_incident_time(F.col("updated_on")).alias("valid_from"), coerce_flag(F.col("arrest")).alias("arrest"))
    revisions = revisions.where("valid_from IS NOT NULL").groupBy("id", "valid_from").agg(F.max("arrest").alias("arrest"))
    in_time = Window.partitionBy("id").orderBy("valid_from")
    changes = revisions.withColumn("before", F.lag("arrest").over(in_time)).where("NOT (arrest <=> before)")
    path = job_folder(spark, "arrest_status_history")
    changes.select("id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "arrest").write.parquet(path)
    return spark.read.parquet(path)


ARREST_STATUS_HISTORY_SQL = f"""
WITH revisions AS (
  SELECT id, {parse_sql("updated_on")} AS valid_from,
         bool_or(coalesce(lower(regexp_replace(arrest, '^\\s+|\\s+$', '', 'g')) IN ('true', '1'), false)) AS arrest
  FROM incident_reports GROUP BY 1, 2),
changes AS (
  SELECT *, lag(arrest) OVER (PARTITION BY id ORDER BY valid_from) AS before
  FROM revisions WHERE valid_from IS NOT NULL)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, arrest
FROM changes WHERE arrest IS DISTINCT FROM before"""
