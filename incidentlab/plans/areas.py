"""Jobs on places: area history, near repeats, map tiles and the monthly briefing of each district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.functions import in_city_box, nan_to_null
from incidentlab.operators.cleaning import impute_areas, with_severity
from incidentlab.operators.history import with_recent_history
from incidentlab.operators.incidents import latest_per_case, valid_incidents, with_calendar
from incidentlab.operators.incidents_sql import with_incidents
from incidentlab.operators.near_repeats import near_repeat_counts
from incidentlab.operators.tiles import tile_counts
from incidentlab.plans.cleaning import IMPUTE_AREAS_SQL
from incidentlab.session import cut_lineage, job_folder
from incidentlab.sources.tables import incident_reports, severity_scale

DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
#: From the level at which the dashboard's map opens to single blocks.
MAP_ZOOMS = range(11, 17)


def _with_filled_areas(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Incidents whose time can be read, with missing areas filled from all records."""
    areas = ["beat", "district", "ward", "community_area"]
    latest = cut_lineage(latest_per_case(incident_reports(spark, data_dir), keep=[*areas, *keep]))
    return with_calendar(impute_areas(latest).where(F.col("incident_ts").isNotNull()))


def area_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean severity of the incidents in the same beat and district in the 30 days before each incident."""
    filled = _with_filled_areas(spark, data_dir, ["primary_type", "latitude", "longitude"])
    valid = filled.where(in_city_box(nan_to_null(F.col("latitude")), nan_to_null(F.col("longitude"))))
    scored = cut_lineage(with_severity(valid, severity_scale(spark, data_dir)).select(
        "case_number", "incident_ts", "beat", "district", "severity"))
    path = job_folder(spark, "area_history_features")
    with_recent_history(with_recent_history(scored, "beat", "severity"), "district", "severity").select(
        "case_number", "beat_n", "beat_severity", "district_n", "district_severity").write.parquet(path)
    return spark.read.parquet(path)


def near_repeat_rates(spark: SparkSession, data_dir: str, distance: float = preset.DBSCAN_EPS, days: int = 7) -> DataFrame:
    """How often an incident follows another of its type nearby within a week."""
    valid = cut_lineage(valid_incidents(incident_reports(spark, data_dir), keep=["primary_type"]).select(
        "primary_type", "latitude", "longitude", "incident_ts"))
    return near_repeat_counts(valid, "primary_type", "latitude", "longitude", "incident_ts", distance, days)


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents for each web map tile and zoom level, written with a folder for each level."""
    valid = valid_incidents(incident_reports(spark, data_dir), keep=["primary_type"])
    tiles = tile_counts(valid, "primary_type", MAP_ZOOMS).withColumnRenamed("top_primary_type", "top_type")
    path = job_folder(spark, "map_tiles")
    tiles.hint("rebalance", "zoom").write.partitionBy("zoom").parquet(path)
    return spark.read.parquet(path).select(*tiles.columns)


def brief_districts(incidents: DataFrame) -> DataFrame:
    """Each district's months: size, change on the year before, leading offence, busiest weekday and hours.

    Incidents without a district form a group of their own.
    """
    month = F.trunc("incident_ts", "month").alias("month")
    facets = ["primary_type", "weekday", "hour"]
    counts = incidents.select("district", month, *facets).groupingSets(
        [["district", "month", f] for f in facets], "district", "month", *facets).agg(
        F.count("*").alias("n"), *[F.grouping(f).alias(f"no_{f}") for f in facets])

    def most_frequent(facet: str) -> F.Column:
        own = (F.col(f"no_{facet}") == 0) & F.col(facet).isNotNull()
        return F.min_by(facet, F.when(own, F.struct(-F.col("n"), F.col(facet)))).alias(facet)

    months = counts.groupBy("district", "month").agg(
        F.sum(F.when(F.col("no_hour") == 0, F.col("n"))).alias("n"), *map(most_frequent, facets))
    year_before = lambda *area: F.sum("n").over(
        Window.partitionBy(*area, F.month("month")).orderBy(F.year("month")).rangeBetween(-1, -1))
    previous = F.when(year_before().isNotNull(), F.coalesce(year_before("district"), F.lit(0)))
    days = F.array(*map(F.lit, DAY_NAMES))
    return months.withColumn("previous_n", previous).select(
        "district", "month", F.date_format("month", "MMM yyyy").alias("month_name"), "n", "previous_n",
        F.when(F.col("previous_n") > 0, 100.0 * (F.col("n") - F.col("previous_n")) / F.col("previous_n")).alias("change_percent"),
        F.col("primary_type").alias("top_type"), F.get(days, F.col("weekday")).alias("busiest_day"),
        F.format_string("%02d:00 – %02d:00", "hour", F.pmod(F.col("hour") + 2, F.lit(24))).alias("peak_window"))


def district_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly briefing for each police district, in readable form."""
    return brief_districts(_with_filled_areas(spark, data_dir, ["primary_type"]))


_FILLED_AREAS = ", filled AS (" + IMPUTE_AREAS_SQL + ")"

AREA_HISTORY_FEATURES_SQL = with_incidents(_FILLED_AREAS + """
, e AS (SELECT v.case_number, v.incident_ts AS t, f.beat, f.district, coalesce(s.score, 2) AS severity
        FROM valid_incidents v JOIN filled f ON v.case_number IS NOT DISTINCT FROM f.case_number
        LEFT JOIN severity_scale s ON v.primary_type = s.primary_type),
b AS (SELECT e.case_number, count(o.t) AS n, avg(o.severity) AS severity FROM e LEFT JOIN e o
      ON o.beat = e.beat AND o.t < e.t AND o.t >= e.t - INTERVAL 30 DAY GROUP BY 1),
d AS (SELECT e.case_number, count(o.t) AS n, avg(o.severity) AS severity FROM e LEFT JOIN e o
      ON o.district = e.district AND o.t < e.t AND o.t >= e.t - INTERVAL 30 DAY GROUP BY 1)
SELECT e.case_number, CASE WHEN e.beat IS NOT NULL THEN b.n END AS beat_n, b.severity AS beat_severity,
       CASE WHEN e.district IS NOT NULL THEN d.n END AS district_n, d.severity AS district_severity
FROM e JOIN b ON e.case_number IS NOT DISTINCT FROM b.case_number JOIN d ON e.case_number IS NOT DISTINCT FROM d.case_number""")

NEAR_REPEAT_RATES_SQL = with_incidents("""
, e AS (SELECT primary_type, latitude AS y, longitude AS x, incident_ts AS t FROM valid_incidents),
r AS (SELECT *, EXISTS (SELECT 1 FROM e o WHERE o.primary_type = e.primary_type AND o.t < e.t AND o.t >= e.t - INTERVAL 7 DAY
        AND (o.x - e.x) * (o.x - e.x) + (o.y - e.y) * (o.y - e.y) <= 0.008 * 0.008) AS near FROM e)
SELECT primary_type, count(*) AS n, count(*) FILTER (WHERE near) AS near_repeats,
       count(*) FILTER (WHERE near) / count(*) AS rate FROM r GROUP BY 1""")

MAP_TILES_SQL = with_incidents("""
, t AS (SELECT CAST(zoom AS INT) AS zoom, latitude, longitude, primary_type,
               CAST(floor(2 ** zoom * (longitude + 180) / 360) AS INT) AS tile_x,
               CAST(floor(2 ** zoom * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS INT) AS tile_y
        FROM valid_incidents, range(11, 17) z(zoom)),
top AS (SELECT zoom, tile_x, tile_y, primary_type, row_number() OVER (PARTITION BY zoom, tile_x, tile_y
               ORDER BY count(*) DESC, primary_type) AS r FROM t WHERE primary_type IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT t.zoom, t.tile_x, t.tile_y, count(*) AS n, avg(latitude) AS latitude, avg(longitude) AS longitude,
       any_value(top.primary_type) AS top_type
FROM t LEFT JOIN top ON t.zoom = top.zoom AND t.tile_x = top.tile_x AND t.tile_y = top.tile_y AND r = 1 GROUP BY 1, 2, 3""")

DISTRICT_BRIEFING_SQL = with_incidents(_FILLED_AREAS + """
, e AS (SELECT coalesce(f.district, -1) AS d, CAST(date_trunc('month', incident_ts) AS DATE) AS m, i.primary_type, i.weekday, i.hour
        FROM incidents i JOIN filled f ON i.case_number IS NOT DISTINCT FROM f.case_number),
c AS (SELECT d, m, count(*) AS n FROM e GROUP BY 1, 2),
t AS (SELECT d, m, primary_type AS v FROM e GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY d, m ORDER BY count(*) DESC, primary_type) = 1),
w AS (SELECT d, m, weekday AS v FROM e GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY d, m ORDER BY count(*) DESC, weekday) = 1),
h AS (SELECT d, m, hour AS v FROM e GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY d, m ORDER BY count(*) DESC, hour) = 1),
p AS (SELECT c.*, CASE WHEN c.m - INTERVAL 1 YEAR IN (SELECT m FROM c) THEN coalesce(b.n, 0) END AS previous_n
      FROM c LEFT JOIN c b ON b.d = c.d AND b.m = c.m - INTERVAL 1 YEAR)
SELECT nullif(d, -1) AS district, m AS month, strftime(m, '%b %Y') AS month_name, n, previous_n,
       CASE WHEN previous_n > 0 THEN 100.0 * (n - previous_n) / previous_n END AS change_percent, t.v AS top_type,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][w.v + 1] AS busiest_day,
       format('{:02d}:00 – {:02d}:00', h.v, (h.v + 2) % 24) AS peak_window
FROM p JOIN t USING (d, m) JOIN w USING (d, m) JOIN h USING (d, m)""")
