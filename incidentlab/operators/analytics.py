"""Descriptive analytics over incident views: counts, shares, rates and peaks.

Every operator is a grouped aggregation (partial aggregation before the
shuffle) joined, where a fixed domain must appear in full, to a small domain
table built from literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.functions import coerce_flag


def _domain(df_spark, name: str, values: list, dtype: str) -> DataFrame:
    return df_spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def kpi_summary(inc: DataFrame) -> DataFrame:
    return inc.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.min("incident_ts").alias("first_ts"),
        F.max("incident_ts").alias("last_ts"),
        F.count_distinct("primary_type").alias("distinct_types"),
        F.avg(coerce_flag(F.col("arrest")).cast("double")).alias("arrest_rate"),
        F.avg(coerce_flag(F.col("domestic")).cast("double")).alias("domestic_rate"),
    )


def top_values(inc: DataFrame, column: str, k: int, label: str | None = None) -> DataFrame:
    """The k most frequent non-null values of ``column`` (ties by value)."""
    counts = (inc.where(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc(column)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc(column))
    return top.select(
        F.lit(label or column).alias("dimension"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(column).cast("string").alias("value"),
        F.col("n"),
    )


def top_categories(inc: DataFrame, spec=(("primary_type", 15), ("district", 20),
                                         ("location_description", 15))) -> DataFrame:
    parts = [top_values(inc, c, k) for c, k in spec]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_n_with_others(inc: DataFrame, column: str = "primary_type", n: int = 10) -> DataFrame:
    counts = (inc.where(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.withColumn(
        "r", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(column))))
    folded = (ranked.withColumn("rank", F.when(F.col("r") <= n, F.col("r")).otherwise(n + 1))
                    .withColumn(column, F.when(F.col("r") <= n, F.col(column))
                                .otherwise(F.lit("Others")))
                    .groupBy("rank", column).agg(F.sum("n").alias("n"))
                    .where(F.col("n") > 0))
    total = F.sum("n").over(Window.partitionBy())
    return folded.select(F.col("rank").cast("int"), F.col(column), F.col("n").cast("bigint"),
                         (F.lit(100.0) * F.col("n") / total).alias("percent"))


def yearly_counts(inc: DataFrame) -> DataFrame:
    counts = inc.groupBy("event_year").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("event_year").cast("int"), "n",
                         F.avg("n").over(Window.partitionBy()).alias("mean_per_year"))


def time_histograms(inc: DataFrame) -> DataFrame:
    """Hour and weekday histograms from one scan via grouping sets."""
    spark = inc.sparkSession
    grouped = (inc.groupingSets([["hour"], ["weekday"]], "hour", "weekday")
                  .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g")))
    observed = grouped.select(
        F.when(F.col("g") == 1, "hour").otherwise("weekday").alias("dimension"),
        F.when(F.col("g") == 1, F.col("hour")).otherwise(F.col("weekday")).cast("int").alias("value"),
        "n")
    domain = spark.createDataFrame(
        [("hour", h) for h in range(24)] + [("weekday", d) for d in range(7)],
        "dimension string, value int")
    return (domain.join(F.broadcast(observed), ["dimension", "value"], "left")
                  .select("dimension", "value", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def day_hour_matrix(inc: DataFrame) -> DataFrame:
    spark = inc.sparkSession
    counts = inc.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n"))
    domain = spark.createDataFrame([(d, h) for d in range(7) for h in range(24)],
                                   "weekday int, hour int")
    return (domain.join(F.broadcast(counts), ["weekday", "hour"], "left")
                  .select("weekday", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def monthly_profile(inc: DataFrame) -> DataFrame:
    per_year = inc.groupBy("event_year", "month").agg(F.count(F.lit(1)).alias("n"))
    return per_year.groupBy("month").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.avg("n").alias("avg_count"),
    ).select(F.col("month").cast("int"), "years", "avg_count")


def category_shares(inc_scored: DataFrame) -> DataFrame:
    """Zero-filled counts and percent over fixed domains.

    ``inc_scored`` carries ``season``, ``weekday``, ``arrest``, ``domestic``,
    ``severity`` and ``band``.
    """
    spark = inc_scored.sparkSession
    flags = inc_scored.select(
        F.col("season"),
        F.when(F.col("weekday") >= 5, "Weekend").otherwise("Weekday").alias("day_type"),
        F.when(coerce_flag(F.col("arrest")), "true").otherwise("false").alias("arrest"),
        F.when(coerce_flag(F.col("domestic")), "true").otherwise("false").alias("domestic"),
        F.col("severity").cast("string").alias("severity"),
        F.col("band"),
    )
    dims = ["season", "day_type", "arrest", "domestic", "severity", "band"]
    long = flags.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims
    ])).alias("kv")).select("kv.*")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    total = inc_scored.agg(F.count(F.lit(1)).alias("total"))
    domain_rows = (
        [("season", s) for s in preset.SEASON_ORDER]
        + [("day_type", "Weekday"), ("day_type", "Weekend")]
        + [("arrest", "true"), ("arrest", "false"), ("domestic", "true"), ("domestic", "false")]
        + [("severity", str(s)) for s in range(2, 11)]
        + [("band", b[2]) for b in preset.BANDS]
    )
    domain = spark.createDataFrame(domain_rows, "dimension string, value string")
    joined = domain.join(F.broadcast(counts), ["dimension", "value"], "left")
    return (joined.crossJoin(F.broadcast(total))
                  .select("dimension", "value",
                          F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                          (F.lit(100.0) * F.coalesce("n", F.lit(0))
                           / F.col("total")).alias("percent")))


def ranked_rates(inc: DataFrame, measure: str, flag: str, group: str,
                 min_support: int, k: int) -> DataFrame:
    f = coerce_flag(F.col(flag)).cast("double")
    overall = inc.agg(F.avg(f).alias("overall_rate"))
    groups = (inc.where(F.col(group).isNotNull())
                 .groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(f).alias("rate"))
                 .where(F.col("n") >= min_support))
    gv = F.col(group).cast("string")
    top = groups.orderBy(F.desc("rate"), F.asc(group)).limit(k)
    w = Window.orderBy(F.desc("rate"), F.asc(group))
    return (top.crossJoin(F.broadcast(overall))
               .select(F.lit(measure).alias("measure"),
                       F.row_number().over(w).cast("int").alias("rank"),
                       gv.alias("group_value"), "n", "rate", "overall_rate",
                       (F.col("rate") >= F.col("overall_rate")).alias("above_overall")))


def ranked_arrest_rates(inc: DataFrame) -> DataFrame:
    return (ranked_rates(inc, "arrest_by_district", "arrest", "district", 100, 20)
            .unionByName(ranked_rates(inc, "arrest_by_type", "arrest", "primary_type", 50, 20))
            .unionByName(ranked_rates(inc, "domestic_by_type", "domestic", "primary_type", 50, 12)))


def rates_by_dimension(inc_scored: DataFrame) -> DataFrame:
    spark = inc_scored.sparkSession
    arrest = coerce_flag(F.col("arrest")).cast("double")
    domestic = coerce_flag(F.col("domestic")).cast("double")
    specs = [("arrest_by_hour", F.col("hour").cast("string"), arrest),
             ("arrest_by_season", F.col("season"), arrest),
             ("arrest_by_band", F.col("band"), arrest),
             ("domestic_by_hour", F.col("hour").cast("string"), domestic),
             ("domestic_by_weekday", F.col("weekday").cast("string"), domestic)]
    long = inc_scored.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), v.alias("value"), fl.alias("flag"))
        for m, v, fl in specs])).alias("kv")).select("kv.*")
    stats = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"),
                                                 F.avg("flag").alias("rate"))
    rows = ([("arrest_by_hour", str(h)) for h in range(24)]
            + [("arrest_by_season", s) for s in ["Winter", "Spring", "Summer", "Fall"]]
            + [("arrest_by_band", b[2]) for b in preset.BANDS]
            + [("domestic_by_hour", str(h)) for h in range(24)]
            + [("domestic_by_weekday", str(d)) for d in range(7)])
    domain = spark.createDataFrame(rows, "measure string, value string")
    return (domain.join(F.broadcast(stats), ["measure", "value"], "left")
                  .select("measure", "value", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                          F.coalesce("rate", F.lit(0.0)).alias("rate")))


def peak_periods(inc: DataFrame) -> DataFrame:
    """Busiest hour and season by count, busiest month by mean yearly count."""
    by_hour = inc.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    by_season = inc.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    by_month = monthly_profile(inc)
    hour = by_hour.agg(F.min_by(F.struct(F.col("hour").cast("string").alias("v"),
                                         F.col("n").cast("double").alias("m")),
                                F.struct(-F.col("n"), F.col("hour"))).alias("p"))
    seas = by_season.agg(F.min_by(F.struct(F.col("season").alias("v"),
                                           F.col("n").cast("double").alias("m")),
                                  F.struct(-F.col("n"), F.col("season"))).alias("p"))
    month = by_month.agg(F.min_by(F.struct(F.col("month").cast("string").alias("v"),
                                           F.col("avg_count").alias("m")),
                                  F.struct(-F.col("avg_count"), F.col("month"))).alias("p"))
    out = (hour.select(F.lit("hour").alias("period"), "p.*")
           .unionByName(seas.select(F.lit("season").alias("period"), "p.*"))
           .unionByName(month.select(F.lit("month").alias("period"), "p.*")))
    return out.select("period", F.col("v").alias("value"), F.col("m").alias("metric"))
