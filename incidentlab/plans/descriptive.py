"""Descriptive jobs over the incident table (headline figures, counts, rates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlab.operators import analytics
from incidentlab.operators.cleaning import with_severity
from incidentlab.operators.incidents import incidents
from incidentlab.operators.incidents_sql import with_incidents
from incidentlab.sources.tables import incident_reports, severity_scale

_FLAGS = ["primary_type", "arrest", "domestic"]


def _incidents(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return incidents(incident_reports(spark, data_dir), keep=keep)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = _incidents(spark, data_dir, _FLAGS)
    return with_severity(inc, severity_scale(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, time range, distinct offence types, arrest and domestic rates."""
    return analytics.kpi_summary(_incidents(spark, data_dir, _FLAGS))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 offence types, top 20 districts and top 15 place descriptions."""
    inc = _incidents(spark, data_dir, ["primary_type", "district", "location_description"])
    return analytics.top_categories(inc)


def top_types_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent offence types and one folded ``Others`` row, with shares."""
    return analytics.top_n_with_others(_incidents(spark, data_dir, ["primary_type"]))


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.yearly_counts(_incidents(spark, data_dir, []))


def time_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.time_histograms(_incidents(spark, data_dir, []))


def day_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.day_hour_matrix(_incidents(spark, data_dir, []))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_profile(_incidents(spark, data_dir, []))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_shares(_scored(spark, data_dir))


def ranked_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = _incidents(spark, data_dir, ["primary_type", "district", "arrest", "domestic"])
    return analytics.ranked_arrest_rates(inc)


def rates_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rates_by_dimension(_scored(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_periods(_incidents(spark, data_dir, []))


# Statements of the same results over DuckDB views, used to check the jobs.
KPI_SUMMARY_SQL = with_incidents("""
SELECT count(*) AS incidents, min(incident_ts) AS first_ts, max(incident_ts) AS last_ts,
       count(DISTINCT primary_type) AS distinct_types,
       avg(CAST(arrest_flag AS DOUBLE)) AS arrest_rate,
       avg(CAST(domestic_flag AS DOUBLE)) AS domestic_rate
FROM incidents""")

TOP_CATEGORIES_SQL = with_incidents("""
, c AS (
  SELECT 'primary_type' AS dimension, primary_type AS value, NULL AS num, count(*) AS n, 15 AS k
  FROM incidents WHERE primary_type IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'district', CAST(district AS VARCHAR), district, count(*), 20
  FROM incidents WHERE district IS NOT NULL GROUP BY district
  UNION ALL
  SELECT 'location_description', location_description, NULL, count(*), 15
  FROM incidents WHERE location_description IS NOT NULL GROUP BY 2)
SELECT dimension, CAST(rank AS INT) AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, num, value) AS rank
  FROM c) WHERE rank <= k""")

TOP_TYPES_WITH_OTHERS_SQL = with_incidents("""
, c AS (SELECT primary_type, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC,
        primary_type) AS r FROM incidents WHERE primary_type IS NOT NULL GROUP BY 1),
f AS (SELECT CASE WHEN r <= 10 THEN r ELSE 11 END AS rank,
             CASE WHEN r <= 10 THEN primary_type ELSE 'Others' END AS primary_type,
             sum(n) AS n FROM c GROUP BY 1, 2)
SELECT CAST(rank AS INT) AS rank, primary_type, CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER () AS percent FROM f WHERE n > 0""")

YEARLY_COUNTS_SQL = with_incidents("""
SELECT event_year, count(*) AS n, avg(count(*)) OVER () AS mean_per_year
FROM incidents GROUP BY 1""")

TIME_HISTOGRAMS_SQL = with_incidents("""
, d AS (SELECT 'hour' AS dimension, CAST(range AS INT) AS value FROM range(24)
        UNION ALL SELECT 'weekday', CAST(range AS INT) FROM range(7)),
c AS (SELECT 'hour' AS dimension, hour AS value, count(*) AS n FROM incidents GROUP BY 2
      UNION ALL SELECT 'weekday', weekday, count(*) FROM incidents GROUP BY 2)
SELECT d.dimension, d.value, coalesce(c.n, 0) AS n
FROM d LEFT JOIN c USING (dimension, value)""")

DAY_HOUR_MATRIX_SQL = with_incidents("""
, d AS (SELECT CAST(a.range AS INT) AS weekday, CAST(b.range AS INT) AS hour
        FROM range(7) a, range(24) b),
c AS (SELECT weekday, hour, count(*) AS n FROM incidents GROUP BY 1, 2)
SELECT d.weekday, d.hour, coalesce(c.n, 0) AS n FROM d LEFT JOIN c USING (weekday, hour)""")

MONTHLY_PROFILE_SQL = with_incidents("""
, c AS (SELECT event_year, month, count(*) AS n FROM incidents GROUP BY 1, 2)
SELECT month, CAST(count(*) AS INT) AS years, avg(n) AS avg_count FROM c GROUP BY 1""")

CATEGORY_SHARES_SQL = with_incidents("""
, d(dimension, value) AS (VALUES ('season','Spring'),('season','Summer'),('season','Fall'),
   ('season','Winter'),('day_type','Weekday'),('day_type','Weekend'),('arrest','true'),
   ('arrest','false'),('domestic','true'),('domestic','false'),('severity','2'),
   ('severity','3'),('severity','4'),('severity','5'),('severity','6'),('severity','7'),
   ('severity','8'),('severity','9'),('severity','10'),('band','Low (1-3)'),
   ('band','Medium (4-6)'),('band','High (7-10)')),
l AS (SELECT 'season' AS dimension, season AS value FROM scored
      UNION ALL SELECT 'day_type', CASE WHEN weekday >= 5 THEN 'Weekend' ELSE 'Weekday' END FROM scored
      UNION ALL SELECT 'arrest', CAST(arrest_flag AS VARCHAR) FROM scored
      UNION ALL SELECT 'domestic', CAST(domestic_flag AS VARCHAR) FROM scored
      UNION ALL SELECT 'severity', CAST(severity AS VARCHAR) FROM scored
      UNION ALL SELECT 'band', band FROM scored),
c AS (SELECT dimension, value, count(*) AS n FROM l GROUP BY 1, 2)
SELECT d.dimension, d.value, coalesce(c.n, 0) AS n,
       100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM scored) AS percent
FROM d LEFT JOIN c USING (dimension, value)""")

RANKED_ARREST_RATES_SQL = with_incidents("""
, g AS (
  SELECT 'arrest_by_district' AS measure, CAST(district AS VARCHAR) AS group_value,
         district AS num, count(*) AS n, avg(CAST(arrest_flag AS DOUBLE)) AS rate, 100 AS s, 20 AS k,
         (SELECT avg(CAST(arrest_flag AS DOUBLE)) FROM incidents) AS overall_rate
  FROM incidents WHERE district IS NOT NULL GROUP BY district
  UNION ALL
  SELECT 'arrest_by_type', primary_type, NULL, count(*), avg(CAST(arrest_flag AS DOUBLE)), 50, 20,
         (SELECT avg(CAST(arrest_flag AS DOUBLE)) FROM incidents)
  FROM incidents WHERE primary_type IS NOT NULL GROUP BY primary_type
  UNION ALL
  SELECT 'domestic_by_type', primary_type, NULL, count(*), avg(CAST(domestic_flag AS DOUBLE)), 50, 12,
         (SELECT avg(CAST(domestic_flag AS DOUBLE)) FROM incidents)
  FROM incidents WHERE primary_type IS NOT NULL GROUP BY primary_type)
SELECT measure, CAST(rank AS INT) AS rank, group_value, n, rate, overall_rate,
       rate >= overall_rate AS above_overall FROM (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY rate DESC, num, group_value) AS rank
  FROM g WHERE n >= s) WHERE rank <= k""")

RATES_BY_DIMENSION_SQL = with_incidents("""
, d AS (SELECT 'arrest_by_hour' AS measure, CAST(range AS VARCHAR) AS value FROM range(24)
        UNION ALL SELECT 'domestic_by_hour', CAST(range AS VARCHAR) FROM range(24)
        UNION ALL SELECT 'domestic_by_weekday', CAST(range AS VARCHAR) FROM range(7)
        UNION ALL SELECT 'arrest_by_season', unnest(['Winter','Spring','Summer','Fall'])
        UNION ALL SELECT 'arrest_by_band', unnest(['Low (1-3)','Medium (4-6)','High (7-10)'])),
l AS (SELECT 'arrest_by_hour' AS measure, CAST(hour AS VARCHAR) AS value, arrest_flag AS f FROM scored
      UNION ALL SELECT 'arrest_by_season', season, arrest_flag FROM scored
      UNION ALL SELECT 'arrest_by_band', band, arrest_flag FROM scored
      UNION ALL SELECT 'domestic_by_hour', CAST(hour AS VARCHAR), domestic_flag FROM scored
      UNION ALL SELECT 'domestic_by_weekday', CAST(weekday AS VARCHAR), domestic_flag FROM scored),
c AS (SELECT measure, value, count(*) AS n, avg(CAST(f AS DOUBLE)) AS rate FROM l GROUP BY 1, 2)
SELECT d.measure, d.value, coalesce(c.n, 0) AS n, coalesce(c.rate, 0.0) AS rate
FROM d LEFT JOIN c USING (measure, value)""")

PEAK_PERIODS_SQL = with_incidents("""
, h AS (SELECT hour, count(*) AS n FROM incidents GROUP BY 1),
s AS (SELECT season, count(*) AS n FROM incidents GROUP BY 1),
m AS (SELECT month, avg(n) AS a FROM (SELECT event_year, month, count(*) AS n
      FROM incidents GROUP BY 1, 2) GROUP BY 1)
SELECT 'hour' AS period, (SELECT CAST(hour AS VARCHAR) FROM h ORDER BY n DESC, hour LIMIT 1) AS value,
       (SELECT CAST(n AS DOUBLE) FROM h ORDER BY n DESC, hour LIMIT 1) AS metric
UNION ALL
SELECT 'season', (SELECT season FROM s ORDER BY n DESC, season LIMIT 1),
       (SELECT CAST(n AS DOUBLE) FROM s ORDER BY n DESC, season LIMIT 1)
UNION ALL
SELECT 'month', (SELECT CAST(month AS VARCHAR) FROM m ORDER BY a DESC, month LIMIT 1),
       (SELECT a FROM m ORDER BY a DESC, month LIMIT 1)""")
