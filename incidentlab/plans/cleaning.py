"""Cleaning and preparation jobs: deduplication, imputation, typing, samples."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.functions import in_city_box
from incidentlab.operators import cleaning, features, quality, sampling
from incidentlab.operators.incidents_sql import with_incidents
from incidentlab.operators.incidents import (
    incidents, latest_per_case, recency_key, valid_incidents, with_calendar,
    with_parsed_times,
)
from incidentlab.session import cut_lineage, job_folder
from incidentlab.sources import csv_export, ingest
from incidentlab.sources.tables import incident_reports, severity_scale


def dedup_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per case number: newest incident, smallest id, latest revision."""
    kept = latest_per_case(incident_reports(spark, data_dir))
    return kept.select(*preset.RAW_COLUMNS)


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beat-median fill of missing coordinates with an overall-median fallback."""
    dedup = latest_per_case(incident_reports(spark, data_dir),
                            keep=["beat", "latitude", "longitude"])
    out = cleaning.impute_coordinates(dedup)
    return out.select("case_number", "latitude", "longitude", "imputed")


def impute_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode fill of beat, then of district, ward and community area by beat."""
    dedup = latest_per_case(incident_reports(spark, data_dir),
                            keep=["beat", "district", "ward", "community_area"])
    out = cleaning.impute_areas(dedup)
    return out.select("case_number", "beat", "district", "ward", "community_area")


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text arrest and domestic flags as booleans, one row per delivered row."""
    raw = incident_reports(spark, data_dir)
    return cleaning.coerce_flags(raw.select("id", "updated_on", "arrest", "domestic"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = incidents(incident_reports(spark, data_dir), keep=[])
    return inc.select("case_number", "incident_ts", "hour", "weekday", "month",
                      F.col("event_year").cast("int"), "season", "is_weekend")


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based code tables of offence type and place description, written for reuse."""
    inc = incidents(incident_reports(spark, data_dir),
                    keep=["primary_type", "location_description"])
    inc = inc.select("primary_type", "location_description").persist()
    vocab = (cleaning.vocabulary(inc, "primary_type")
             .unionByName(cleaning.vocabulary(inc, "location_description")))
    path = job_folder(spark, "label_vocabulary")
    vocab.write.mode("overwrite").parquet(path)
    inc.unpersist()
    return spark.read.parquet(path)


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    dedup = latest_per_case(incident_reports(spark, data_dir), keep=["primary_type"])
    scored = cleaning.with_severity(dedup, severity_scale(spark, data_dir))
    return scored.select("case_number", "primary_type", "severity", "band")


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The clean incident table, built in a fixed order of steps.

    Deduplicate; impute coordinates by beat; parse the date and drop rows
    without a date or coordinate; derive calendar parts; impute beat and area
    codes; encode offence type and place; coerce flags; keep the city box.
    Medians, modes and vocabularies therefore see out-of-box rows.
    """
    dedup = cut_lineage(latest_per_case(raw))
    filled = cut_lineage(cleaning.impute_coordinates(dedup).drop("imputed"))
    dated = filled.where(F.col("incident_ts").isNotNull()
                         & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cal = with_calendar(dated)
    areas = cut_lineage(cleaning.impute_areas(cal))
    typed = areas.withColumns({
        "primary_type": F.coalesce(F.col("primary_type"), F.lit("UNKNOWN")),
        "location_description": F.coalesce(F.col("location_description"), F.lit("UNKNOWN")),
    })
    vocab = (cleaning.vocabulary(typed, "primary_type")
             .unionByName(cleaning.vocabulary(typed, "location_description")))
    enc = cleaning.encode(typed, vocab, "primary_type", "primary_type_code")
    enc = cleaning.encode(enc, vocab, "location_description", "location_desc_code")
    flags = cleaning.coerce_flags(enc)
    return flags.where(in_city_box(F.col("latitude"), F.col("longitude")))


def incident_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean incident table and return it read back."""
    path = job_folder(spark, "incident_cleaning")
    clean_incidents(incident_reports(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stage_stats(df: DataFrame, stage: str) -> DataFrame:
    nulls = None
    for c in df.columns:
        dt = df.schema[c].dataType.simpleString()
        cond = F.col(c).isNull() | F.isnan(c) if dt in ("double", "float") else F.col(c).isNull()
        term = cond.cast("bigint")
        nulls = term if nulls is None else nulls + term
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(nulls).alias("null_cells"),
                  F.count_distinct(F.coalesce(F.col("case_number"), F.lit("\u0000null")))
                  .alias("keys")).select(
        F.lit(stage).alias("stage"), "rows", F.lit(len(df.columns)).alias("columns"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        (F.col("rows") - F.col("keys")).alias("duplicate_keys"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null cells, duplicate keys and columns before and after cleaning."""
    raw = incident_reports(spark, data_dir)
    folder = job_folder(spark, "cleaning_report")
    clean_incidents(raw).write.mode("overwrite").parquet(f"{folder}/clean")
    after = spark.read.parquet(f"{folder}/clean")
    both = _stage_stats(raw, "before").unionByName(_stage_stats(after, "after")).collect()
    b, a = both[0], both[1]
    if a["duplicate_keys"] != 0:
        raise RuntimeError("cleaned incident table repeats a case_number")
    rows = [(r["stage"], r["rows"], r["columns"], r["null_cells"], r["duplicate_keys"],
             b["rows"] - a["rows"], a["columns"] - b["columns"]) for r in (b, a)]
    report = spark.createDataFrame(rows, "stage string, rows bigint, columns int, "
                                         "null_cells bigint, duplicate_keys bigint, "
                                         "rows_removed bigint, columns_added int")
    report.write.mode("overwrite").parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def most_recent_incidents(spark: SparkSession, data_dir: str, n: int = preset.RECENT_N) -> DataFrame:
    """The N newest delivered records by incident time, repeats included."""
    raw = with_parsed_times(incident_reports(spark, data_dir)
                            .select("id", "case_number", "date", "updated_on"))
    key = recency_key(F.col("incident_ts"), F.col("id"), F.col("updated_ts"))
    ranked = sampling.newest_first(raw.withColumn("_k", key), n, [F.col("_k")], "incident_ts")
    return ranked.select("rank", "id", "case_number", "incident_ts", "updated_on")


def recent_window(spark: SparkSession, data_dir: str, direction: str = "newest",
                  fraction: float = 0.2) -> DataFrame:
    """The newest (or oldest) fifth of valid incidents, ties by case number."""
    valid = valid_incidents(incident_reports(spark, data_dir), keep=["arrest"])
    valid = valid.select("case_number", "incident_ts", "latitude", "longitude", "hour",
                         "arrest").persist()
    n = int(fraction * valid.count())
    ts = F.col("incident_ts")
    order = [ts.desc() if direction == "newest" else ts.asc(), F.col("case_number").asc()]
    ranked = sampling.global_rank(valid, order)
    valid.unpersist()
    return ranked.where(F.col("rank") <= n).drop("rank")


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 5000,
                  seed: int = preset.SEED) -> DataFrame:
    valid = valid_incidents(incident_reports(spark, data_dir), keep=["district"])
    return sampling.seeded_sample(valid.select("case_number", "latitude", "longitude",
                                               "district"), n, seed)


def drift_reference_snapshot(spark: SparkSession, data_dir: str, n: int = 10000,
                             seed: int = preset.SEED) -> DataFrame:
    """A seeded sample of valid incidents written as the drift baseline."""
    return save_snapshot(valid_incidents(incident_reports(spark, data_dir), keep=["arrest", "primary_type"]), n, seed)


def save_snapshot(valid: DataFrame, n: int = 10000, seed: int = preset.SEED) -> DataFrame:
    spark = valid.sparkSession
    snap = sampling.seeded_sample(valid.select("case_number", "latitude", "longitude", "hour",
                                               "arrest", "primary_type"), n, seed)
    path = job_folder(spark, "drift_reference_snapshot")
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def schema_check(spark: SparkSession, data_dir: str, min_rows: int = preset.MIN_ROWS) -> DataFrame:
    """Required columns and minimum rows of a delivered table, every problem reported."""
    return ingest.schema_checks(spark, incident_reports(spark, data_dir), min_rows=min_rows)


def incident_ingest(spark: SparkSession, data_dir: str, min_rows: int = 1) -> DataFrame:
    """Typed incident table (partitioned by incident year and month) plus quarantine.

    Stops before writing anything when a required column is missing or there are fewer than ``min_rows`` rows.
    """
    raw = ingest.normalize_columns(incident_reports(spark, data_dir))
    failed = ingest.schema_checks(spark, raw, min_rows=min_rows).where(~F.col("passed")).collect()
    if failed:
        raise ValueError("incident export fails the schema check: " + "; ".join(f"{r['check']} ({r.detail})" for r in failed))
    accepted, quarantined = ingest.ingest(raw)
    paths = ingest.write_typed(accepted, quarantined, job_folder(spark, "incident_ingest"))
    out = spark.read.parquet(paths["table"])
    return out.select(*preset.RAW_COLUMNS, "incident_ts", "updated_ts")


def incident_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated incidents as gzip CSV, verified by reading the copy back."""
    dedup = latest_per_case(incident_reports(spark, data_dir)).select(*preset.RAW_COLUMNS)
    return csv_export.export_and_verify(spark, dedup, job_folder(spark, "incident_csv_export"))


def feature_table(valid: DataFrame, scale: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features, bounds) of valid incidents."""
    bounds = features.fit_minmax(valid)
    feats = features.apply_minmax(features.with_cyclical(valid), bounds, clip=False)
    feats = cleaning.with_severity(feats, scale, out="severity_score")
    return feats, bounds


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclical encodings, normalised coordinates and severity; table and bounds written."""
    valid = cut_lineage(valid_incidents(incident_reports(spark, data_dir), keep=["primary_type"]))
    return save_features(valid, severity_scale(spark, data_dir))


def save_features(valid: DataFrame, scale: DataFrame) -> DataFrame:
    spark = valid.sparkSession
    feats, bounds = feature_table(valid, scale)
    folder = job_folder(spark, "feature_build")
    bounds.write.mode("overwrite").parquet(f"{folder}/bounds")
    (feats.select("case_number", *preset.FEATURE_COLUMNS)
          .write.mode("overwrite").parquet(f"{folder}/features"))
    return spark.read.parquet(f"{folder}/features")


def minmax_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds fitted on 2023 incidents applied, with clipping, to 2024 incidents."""
    valid = valid_incidents(incident_reports(spark, data_dir), keep=[])
    bounds = features.fit_minmax(valid.where(F.col("event_year") == 2023))
    folder = job_folder(spark, "minmax_apply")
    bounds.write.mode("overwrite").parquet(f"{folder}/bounds")
    reloaded = spark.read.parquet(f"{folder}/bounds")
    cur = valid.where(F.col("event_year") == 2024)
    out = features.apply_minmax(cur, reloaded, clip=True, flag="clipped")
    return out.select("case_number", "lat_norm", "lon_norm", "clipped")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(incident_reports(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(incident_reports(spark, data_dir))


def validate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the cleaned table; box violations fail, others only warn."""
    report = quality.validate_clean(incident_cleaning(spark, data_dir))
    require_rules(report, ("lat_in_box", "lon_in_box"))
    return report


def require_rules(report: DataFrame, strict: tuple[str, ...]) -> None:
    """Fail when a rule in ``strict`` is broken, and warn about every other broken rule."""
    broken = {r.rule: r.violations for r in report.where(~F.col("passed")).collect()}
    if fatal := sorted(broken.keys() & set(strict)):
        raise RuntimeError(f"broken rules: {', '.join(fatal)}")
    for rule, n in broken.items():
        warnings.warn(f"rule {rule} is broken by {n} rows", stacklevel=3)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invariants of the feature table: unit circle, ranges, severity, no nulls."""
    feats = feature_build(spark, data_dir)
    cols = set(feats.columns)
    checks = []
    for name, (s, c) in {"hour": ("hour_sin", "hour_cos"), "day": ("day_sin", "day_cos"),
                         "month": ("month_sin", "month_cos")}.items():
        checks.append((f"unit_circle_{name}",
                       F.count_if(F.abs(F.col(s) * F.col(s) + F.col(c) * F.col(c) - 1) > 1e-5)))
    checks.append(("lat_norm_range", F.count_if(~F.col("lat_norm").between(0, 1))))
    checks.append(("lon_norm_range", F.count_if(~F.col("lon_norm").between(0, 1))))
    checks.append(("severity_range", F.count_if(~F.col("severity_score").between(2, 10))))
    any_null = None
    for c in preset.FEATURE_COLUMNS:
        if c in cols:
            t = F.col(c).isNull() | (F.isnan(c) if c != "severity_score" else F.lit(False))
            any_null = t if any_null is None else (any_null | t)
    checks.append(("no_nulls", F.count_if(any_null)))
    got = feats.agg(*[e.alias(n) for n, e in checks]).first()
    import math
    h0 = (math.sin(0.0), math.cos(0.0))
    h23 = (math.sin(2 * math.pi * 23 / 24), math.cos(2 * math.pi * 23 / 24))
    wrap = 0 if math.dist(h0, h23) < 1 else 1
    rules = [(n, got[n]) for n, _ in checks]
    rules.append(("all_features", sum(1 for c in preset.FEATURE_COLUMNS if c not in cols)))
    rules.append(("hour_wrap", wrap))
    return quality.rule_table(spark, rules)


# Statements of the same results over DuckDB views, used to check the jobs.
DEDUP_CASES_SQL = with_incidents(
    "SELECT " + ", ".join(preset.RAW_COLUMNS) + " FROM latest")

IMPUTE_COORDINATES_SQL = with_incidents("""
, d AS (SELECT case_number, beat,
               CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
               CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon FROM latest),
m AS (SELECT beat, median(lat) AS ma, median(lon) AS mb FROM d
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND beat IS NOT NULL GROUP BY beat),
f AS (SELECT d.case_number, coalesce(d.lat, m.ma) AS lat, coalesce(d.lon, m.mb) AS lon,
             d.lat IS NULL OR d.lon IS NULL AS imputed FROM d LEFT JOIN m USING (beat))
SELECT case_number, coalesce(lat, (SELECT median(lat) FROM f)) AS latitude,
       coalesce(lon, (SELECT median(lon) FROM f)) AS longitude, imputed FROM f""")


def _area_sql() -> str:
    parts = ["""
, b AS (SELECT beat FROM latest WHERE beat IS NOT NULL GROUP BY beat
        ORDER BY count(*) DESC, beat LIMIT 1),
f0 AS (SELECT case_number, coalesce(beat, (SELECT beat FROM b)) AS beat, district, ward,
              community_area FROM latest)"""]
    prev = "f0"
    for i, c in enumerate(["district", "ward", "community_area"], start=1):
        parts.append(f""",
m{i} AS (SELECT beat, {c} AS v FROM (SELECT beat, {c}, row_number() OVER (PARTITION BY beat
         ORDER BY count(*) DESC, {c}) AS r FROM {prev} WHERE {c} IS NOT NULL GROUP BY beat, {c})
         WHERE r = 1),
h{i} AS (SELECT {prev}.* REPLACE (coalesce({prev}.{c}, m{i}.v) AS {c})
         FROM {prev} LEFT JOIN m{i} USING (beat)),
g{i} AS (SELECT {c} AS v FROM h{i} WHERE {c} IS NOT NULL GROUP BY {c}
         ORDER BY count(*) DESC, {c} LIMIT 1),
f{i} AS (SELECT * REPLACE (coalesce({c}, (SELECT v FROM g{i})) AS {c}) FROM h{i})""")
        prev = f"f{i}"
    parts.append(f"\nSELECT case_number, beat, district, ward, community_area FROM {prev}")
    return with_incidents("".join(parts))


IMPUTE_AREAS_SQL = _area_sql()

COERCE_FLAGS_SQL = """
SELECT id, updated_on,
  coalesce(lower(regexp_replace(arrest, '^\\s+|\\s+$', '', 'g')) IN ('true', '1'), false) AS arrest,
  coalesce(lower(regexp_replace(domestic, '^\\s+|\\s+$', '', 'g')) IN ('true', '1'), false) AS domestic
FROM incident_reports"""

CALENDAR_FEATURES_SQL = with_incidents("""
SELECT case_number, incident_ts, hour, weekday, month, event_year, season, is_weekend
FROM incidents""")

LABEL_VOCABULARY_SQL = with_incidents("""
, v AS (SELECT 'primary_type' AS column_name, coalesce(primary_type, 'UNKNOWN') AS value
        FROM incidents UNION ALL
        SELECT 'location_description', coalesce(location_description, 'UNKNOWN') FROM incidents)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INT) AS code,
       count(*) AS n FROM v GROUP BY 1, 2""")

SEVERITY_BANDS_SQL = with_incidents("""
SELECT l.case_number, l.primary_type, CAST(coalesce(s.score, 2) AS INT) AS severity,
       CASE WHEN coalesce(s.score, 2) > 0 AND coalesce(s.score, 2) <= 3 THEN 'Low (1-3)'
            WHEN coalesce(s.score, 2) > 3 AND coalesce(s.score, 2) <= 6 THEN 'Medium (4-6)'
            WHEN coalesce(s.score, 2) > 6 AND coalesce(s.score, 2) <= 10 THEN 'High (7-10)'
       END AS band
FROM latest l LEFT JOIN severity_scale s ON l.primary_type = s.primary_type""")

MOST_RECENT_INCIDENTS_SQL = with_incidents("""
SELECT CAST(row_number() OVER (ORDER BY incident_ts DESC NULLS LAST, id,
       updated_ts DESC NULLS LAST) AS INT) AS rank, id, case_number, incident_ts, updated_on
FROM parsed ORDER BY incident_ts DESC NULLS LAST, id, updated_ts DESC NULLS LAST LIMIT 50000""")

RECENT_WINDOW_SQL = with_incidents("""
SELECT case_number, incident_ts, latitude, longitude, hour, arrest FROM valid_incidents
ORDER BY incident_ts DESC, case_number
LIMIT (SELECT CAST(floor(0.2 * count(*)) AS BIGINT) FROM valid_incidents)""")

FEATURE_BUILD_SQL = with_incidents("""
, b AS (SELECT min(latitude) AS a0, max(latitude) AS a1, min(longitude) AS o0,
               max(longitude) AS o1 FROM valid_incidents)
SELECT case_number, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * weekday / 7) AS day_sin, cos(2 * pi() * weekday / 7) AS day_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       (latitude - a0) / (a1 - a0) AS lat_norm, (longitude - o0) / (o1 - o0) AS lon_norm,
       CAST(coalesce(s.score, 2) AS INT) AS severity_score
FROM valid_incidents v CROSS JOIN b LEFT JOIN severity_scale s ON v.primary_type = s.primary_type""")

MINMAX_APPLY_SQL = with_incidents("""
, b AS (SELECT min(latitude) AS a0, max(latitude) AS a1, min(longitude) AS o0,
               max(longitude) AS o1 FROM valid_incidents WHERE event_year = 2023),
r AS (SELECT case_number, (latitude - a0) / (a1 - a0) AS la, (longitude - o0) / (o1 - o0) AS lo
      FROM valid_incidents CROSS JOIN b WHERE event_year = 2024)
SELECT case_number, least(greatest(la, 0.0), 1.0) AS lat_norm,
       least(greatest(lo, 0.0), 1.0) AS lon_norm,
       la < 0 OR la > 1 OR lo < 0 OR lo > 1 AS clipped FROM r""")


def _null_profile_sql() -> str:
    terms = []
    for c in preset.RAW_COLUMNS:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in ("latitude", "longitude") else "")
        terms.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS nulls, "
                     f"count(*) AS n FROM incident_reports")
    body = " UNION ALL ".join(terms)
    return (f"SELECT CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INT) AS rank, "
            f"column_name, nulls, 100.0 * nulls / n AS percent FROM ({body})")


NULL_PROFILE_SQL = _null_profile_sql()
