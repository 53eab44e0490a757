"""Drift jobs: KS and rate-shift checks between incident periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import strict_flag
from incidentlab.operators import drift
from incidentlab.operators.category_drift import category_shift
from incidentlab.operators.incidents import incidents
from incidentlab.operators.incidents_sql import with_incidents
from incidentlab.session import cut_lineage
from incidentlab.sources.tables import incident_reports

KS_FEATURES = {"latitude": "latitude", "longitude": "longitude", "hour": "hour"}


def _long(df: DataFrame, features: dict[str, str], grp: F.Column | None) -> DataFrame:
    cols = [F.struct(F.lit(name).alias("feature"), F.col(src).cast("double").alias("value"))
            for name, src in features.items()]
    sel = [F.explode(F.array(*cols)).alias("kv")]
    if grp is not None:
        sel.append(grp.alias("grp"))
    out = df.select(*sel).select("kv.*", *(["grp"] if grp is not None else []))
    return out


def monthly_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS of latitude, longitude and hour for each 2024 month against all of 2023."""
    inc = cut_lineage(incidents(incident_reports(spark, data_dir), keep=["latitude", "longitude"]).select("latitude", "longitude", "hour", "month", "event_year"))
    ref = _long(inc.where(F.col("event_year") == 2023), KS_FEATURES, None)
    cur = _long(inc.where(F.col("event_year") == 2024), KS_FEATURES, F.col("month"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("grp"))
    feats = spark.createDataFrame([(f,) for f in KS_FEATURES], "feature string")
    # Every (feature, month) appears, even a month without 2024 rows.
    cur_all = cur.unionByName(feats.crossJoin(months).select(
        "feature", F.lit(None).cast("double").alias("value"), "grp"))
    res = drift.ks_by_group(ref, cur_all)
    return res.select("feature", F.col("grp").cast("int").alias("month"), "n_ref", "n_cur",
                      "statistic", "p_value", "drift", "skipped")


def monthly_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = incidents(incident_reports(spark, data_dir), keep=["arrest"])
    flag = strict_flag(F.col("arrest"))
    ref = inc.where(F.col("event_year") == 2023).select(flag.alias("flag"))
    cur = inc.where(F.col("event_year") == 2024).select(F.col("month").alias("grp"),
                                                        flag.alias("flag"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("grp"),
                                       F.lit(None).cast("double").alias("flag"))
    res = drift.rate_shift_by_group(ref, cur.unionByName(months))
    return res.select(F.col("grp").cast("int").alias("month"), "ref_rate", "cur_rate", "shift",
                      "p_value", "drift")


def drift_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    ks = monthly_ks_drift(spark, data_dir)
    return ks.select("feature", "month", "p_value",
                     drift.triage(F.col("p_value"), F.col("skipped")).alias("action"))


def drift_checks(ref: DataFrame, cur: DataFrame) -> DataFrame:
    """The drift report between two incident frames (needs hour, coordinates, arrest)."""
    feats = {"latitude": "latitude", "longitude": "longitude", "hour_of_day": "hour"}
    ks = drift.ks_by_group(_long(ref, feats, None), _long(cur, feats, F.lit(0)))
    ks_rows = ks.select(
        "feature", F.round("statistic", 4).alias("statistic"), F.round("p_value", 4).alias("p_value"),
        "drift", F.when(F.col("skipped"), "skipped").otherwise(drift.KS_METHOD).alias("method"))
    rate = drift.rate_shift_by_group(ref.select(strict_flag(F.col("arrest")).alias("flag")),
                                     cur.select(F.lit(0).alias("grp"),
                                                strict_flag(F.col("arrest")).alias("flag")))
    rate_rows = rate.select(F.lit("arrest_rate").alias("feature"),
                            F.round("shift", 4).alias("statistic"),
                            F.round("p_value", 4).alias("p_value"), "drift",
                            F.lit("rate_difference").alias("method"))
    both = ks_rows.unionByName(rate_rows)
    total = both.agg(F.count_if("drift").cast("int").alias("drifted_total"))
    return both.crossJoin(F.broadcast(total)).select(
        "feature", "statistic", "p_value", F.col("drift").alias("drift_detected"), "method",
        "drifted_total")


def drift_report(spark: SparkSession, data_dir: str, ref_year: int = 2023,
                 cur_year: int = 2024) -> DataFrame:
    """Per-feature drift of one year against another, with the drifted total."""
    inc = incidents(incident_reports(spark, data_dir), keep=["latitude", "longitude", "arrest"])
    inc = cut_lineage(inc.select("latitude", "longitude", "hour", "arrest", "event_year"))
    ref = inc.where(F.col("event_year") == ref_year)
    cur = inc.where(F.col("event_year") == cur_year)
    if ref.limit(1).count() == 0 or cur.limit(1).count() == 0:
        raise ValueError("a drift period has no rows; refusing to report no drift")
    return drift_checks(ref, cur)


def category_drift(spark: SparkSession, data_dir: str, ref_year: int = 2023, cur_year: int = 2024) -> DataFrame:
    """Which offence types and districts have become more or less common from one year to another."""
    inc = incidents(incident_reports(spark, data_dir), keep=["primary_type", "district"])
    inc = cut_lineage(inc.where(F.col("event_year").isin(ref_year, cur_year)).select("primary_type", "district", "event_year"))
    if inc.select("event_year").distinct().count() < len({ref_year, cur_year}):
        raise ValueError("a drift period has no rows; refusing to report no drift")
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                         for c in ("primary_type", "district")])
    return category_shift(inc.select((F.col("event_year") == cur_year).alias("current"), F.inline(features)))


# Statements of the same results over DuckDB views, used to check the jobs.
MONTHLY_KS_DRIFT_SQL = with_incidents("""
, ref AS (SELECT 'latitude' AS f, latitude AS v FROM incidents WHERE event_year = 2023
          UNION ALL SELECT 'longitude', longitude FROM incidents WHERE event_year = 2023
          UNION ALL SELECT 'hour', CAST(hour AS DOUBLE) FROM incidents WHERE event_year = 2023),
cur AS (SELECT 'latitude' AS f, month AS g, latitude AS v FROM incidents WHERE event_year = 2024
        UNION ALL SELECT 'longitude', month, longitude FROM incidents WHERE event_year = 2024
        UNION ALL SELECT 'hour', month, CAST(hour AS DOUBLE) FROM incidents WHERE event_year = 2024),
rc AS (SELECT f, v, count(*) AS n FROM ref WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
cc AS (SELECT f, g, v, count(*) AS n FROM cur WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
months AS (SELECT CAST(range AS INT) AS g FROM range(1, 13)),
feats AS (SELECT DISTINCT f FROM (VALUES ('latitude'), ('longitude'), ('hour')) t(f)),
u AS (SELECT f, g, v, sum(rn) AS rn, sum(cn) AS cn FROM (
        SELECT rc.f, months.g, rc.v, rc.n AS rn, 0 AS cn FROM rc CROSS JOIN months
        UNION ALL SELECT f, g, v, 0, n FROM cc) GROUP BY ALL),
cum AS (SELECT f, g, sum(rn) OVER w AS cr, sum(cn) OVER w AS ccum FROM u
        WINDOW w AS (PARTITION BY f, g ORDER BY v)),
nr AS (SELECT f, sum(n) AS n_ref FROM rc GROUP BY f),
nc AS (SELECT f, g, sum(n) AS n_cur FROM cc GROUP BY ALL),
base AS (SELECT feats.f, months.g, coalesce(nr.n_ref, 0) AS n_ref, coalesce(nc.n_cur, 0) AS n_cur
         FROM feats CROSS JOIN months LEFT JOIN nr USING (f) LEFT JOIN nc USING (f, g)),
d AS (SELECT cum.f, cum.g, max(abs(CAST(cr AS HUGEINT) * base.n_cur
             - CAST(ccum AS HUGEINT) * base.n_ref)) AS gap
      FROM cum JOIN base USING (f, g) GROUP BY ALL),
s AS (SELECT base.*, base.n_ref < 10 OR base.n_cur < 10 AS skipped,
             CASE WHEN base.n_ref < 10 OR base.n_cur < 10 THEN 0.0
                  ELSE CAST(d.gap AS DOUBLE) / (CAST(base.n_ref AS DOUBLE) * base.n_cur) END AS stat
      FROM base LEFT JOIN d USING (f, g)),
p AS (SELECT *, stat * sqrt(n_ref * n_cur / CAST(n_ref + n_cur AS DOUBLE)) AS lam FROM s)
SELECT f AS feature, g AS month, n_ref, n_cur, stat AS statistic,
       CASE WHEN skipped THEN 1.0 WHEN lam < 0.1 THEN 1.0
            ELSE least(greatest(2 * list_sum(list_transform(range(1, 101),
                 lambda j: power(-1.0, j - 1) * exp(-2.0 * j * j * lam * lam))), 0.0), 1.0)
       END AS p_value,
       (CASE WHEN skipped THEN 1.0 WHEN lam < 0.1 THEN 1.0
            ELSE least(greatest(2 * list_sum(list_transform(range(1, 101),
                 lambda j: power(-1.0, j - 1) * exp(-2.0 * j * j * lam * lam))), 0.0), 1.0)
       END) < 0.05 AS drift, skipped
FROM p""")

MONTHLY_RATE_DRIFT_SQL = with_incidents("""
, fl AS (SELECT event_year, month, CASE WHEN lower(arrest) = 'true' THEN 1.0
                WHEN lower(arrest) = 'false' THEN 0.0 END AS flag FROM incidents),
r AS (SELECT avg(flag) AS ref_rate FROM fl WHERE event_year = 2023),
c AS (SELECT CAST(m.range AS INT) AS month, avg(fl.flag) AS cur_rate FROM range(1, 13) m
      LEFT JOIN fl ON fl.month = m.range AND fl.event_year = 2024 GROUP BY 1)
SELECT month, ref_rate, cur_rate, abs(cur_rate - ref_rate) AS shift,
       1 - abs(cur_rate - ref_rate) AS p_value,
       coalesce(abs(cur_rate - ref_rate) > 0.05, false) AS drift FROM c, r""")

CATEGORY_DRIFT_SQL = with_incidents("""
, v AS (SELECT 'primary_type' AS feature, primary_type AS value, event_year FROM incidents UNION ALL
        SELECT 'district', CAST(district AS VARCHAR), event_year FROM incidents),
c AS (SELECT feature, value, count(*) FILTER (WHERE event_year = 2023) AS n_ref, count(*) FILTER (WHERE event_year = 2024) AS n_cur
      FROM v WHERE value IS NOT NULL AND event_year IN (2023, 2024) GROUP BY 1, 2),
t AS (SELECT *, sum(n_ref) OVER f AS r, sum(n_cur) OVER f AS q FROM c WINDOW f AS (PARTITION BY feature)),
e AS (SELECT *, (n_ref + n_cur) * r / (r + q) AS e_ref, (n_ref + n_cur) * q / (r + q) AS e_cur FROM t)
SELECT feature, value, n_ref, n_cur, n_ref / r AS ref_share, n_cur / q AS cur_share,
       round(sum((n_ref - e_ref) * (n_ref - e_ref) / e_ref + (n_cur - e_cur) * (n_cur - e_cur) / e_cur) OVER (PARTITION BY feature), 4) AS statistic
FROM e""")
