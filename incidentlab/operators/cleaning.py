"""Cleaning operators: imputation, flag coercion, severity and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.functions import coerce_flag, nan_to_null, severity_band
from incidentlab.operators.lookup import small_side
from incidentlab.operators.order_stats import grouped_median


def impute_coordinates(df: DataFrame, group: str = "beat",
                       cols: tuple[str, str] = ("latitude", "longitude")) -> DataFrame:
    """Fill null coordinates with the group median, then with the overall median.

    Group medians use only rows with every coordinate present; each column is
    filled separately; the fallback median is taken after the group fill.
    Medians are exact, and only values close to them are sorted, so a
    hot group's values never sit in one task.
    Adds ``imputed`` (true when any coordinate was filled).
    """
    a, b = cols
    base = df.withColumns({a: nan_to_null(F.col(a)), b: nan_to_null(F.col(b))})
    complete = base.where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.col(group).isNotNull())
    med = _stacked_medians(complete, [group], a, b, "_ma", "_mb")
    filled = (base.join(small_side(med), group, "left")
                  .withColumn("imputed", F.col(a).isNull() | F.col(b).isNull())
                  .withColumns({a: F.coalesce(F.col(a), F.col("_ma")),
                                b: F.coalesce(F.col(b), F.col("_mb"))})
                  .drop("_ma", "_mb"))
    overall = _stacked_medians(filled, [], a, b, "_ga", "_gb")
    return (filled.crossJoin(F.broadcast(overall))
                  .withColumns({a: F.coalesce(F.col(a), F.col("_ga")),
                                b: F.coalesce(F.col(b), F.col("_gb"))})
                  .drop("_ga", "_gb"))


def _stacked_medians(df: DataFrame, group: list[str], a: str, b: str, out_a: str,
                     out_b: str) -> DataFrame:
    """Medians of two columns per group in one pass (columns stacked as a key)."""
    long = df.select(*group, F.explode(F.array(
        F.struct(F.lit(0).alias("_k"), F.col(a).cast("double").alias("_x")),
        F.struct(F.lit(1).alias("_k"), F.col(b).cast("double").alias("_x")))).alias("kv")
    ).select(*group, "kv.*")
    med = grouped_median(long, [*group, "_k"], "_x", "_m")
    wide = med.groupBy(*group).agg(F.max(F.when(F.col("_k") == 0, F.col("_m"))).alias(out_a),
                                   F.max(F.when(F.col("_k") == 1, F.col("_m"))).alias(out_b))
    return wide


def _mode_of(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Most frequent ``value`` per ``keys`` from pre-aggregated counts; ties to the smallest."""
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias(value))


def impute_areas(df: DataFrame, group: str = "beat",
                 cols: tuple[str, ...] = ("district", "ward", "community_area")) -> DataFrame:
    """Fill a null ``group`` with its global mode, then each of ``cols`` with the
    group's mode, then with the column's global mode after the group fill.

    Everything is derived from (column, group, value) counts, so no group's
    rows are gathered in one place: the global mode after the group fill is
    the mode of the observed counts plus each group's null count credited to
    that group's mode.  Ties go to the smallest value.  Two joins in total.
    """
    beat_counts = (df.where(F.col(group).isNotNull())
                     .groupBy(group).agg(F.count(F.lit(1)).alias("_n")))
    beat_mode = _mode_of(beat_counts, [], group).withColumnRenamed(group, "_gm")
    base = (df.crossJoin(F.broadcast(beat_mode))
              .withColumn(group, F.coalesce(F.col(group), F.col("_gm"))).drop("_gm"))
    long = base.select(F.col(group), F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("bigint").alias("_v")) for c in cols
    ])).alias("kv")).select(group, "kv.*")
    counts = long.groupBy("_c", group, "_v").agg(F.count(F.lit(1)).alias("_n"))
    observed = counts.where(F.col("_v").isNotNull())
    by_group = _mode_of(observed, ["_c", group], "_v")
    nulls = counts.where(F.col("_v").isNull()).select("_c", group, F.col("_n").alias("_nn"))
    credited = (nulls.join(by_group, ["_c", group])
                     .select("_c", "_v", F.col("_nn").alias("_n")))
    after_fill = (observed.select("_c", "_v", "_n").unionByName(credited)
                          .groupBy("_c", "_v").agg(F.sum("_n").alias("_n")))
    glob = _mode_of(after_fill, ["_c"], "_v")
    wide_group = by_group.groupBy(group).pivot("_c", list(cols)).agg(F.first("_v"))
    wide_glob = glob.groupBy().pivot("_c", list(cols)).agg(F.first("_v"))
    wide_group = wide_group.select(group, *[F.col(c).alias(f"_b_{c}") for c in cols])
    wide_glob = wide_glob.select(*[F.col(c).alias(f"_g_{c}") for c in cols])
    out = (base.join(small_side(wide_group), group, "left")
               .crossJoin(F.broadcast(wide_glob)))
    types = {c: df.schema[c].dataType for c in cols}
    return (out.withColumns({c: F.coalesce(F.col(c), F.col(f"_b_{c}").cast(types[c]),
                                           F.col(f"_g_{c}").cast(types[c])) for c in cols})
               .drop(*[f"_b_{c}" for c in cols], *[f"_g_{c}" for c in cols]))


def coerce_flags(df: DataFrame, cols: tuple[str, ...] = ("arrest", "domestic")) -> DataFrame:
    return df.withColumns({c: coerce_flag(F.col(c)) for c in cols})


def with_severity(df: DataFrame, scale: DataFrame, type_col: str = "primary_type",
                  out: str = "severity") -> DataFrame:
    """Exact-match severity lookup (no trimming or case folding), default 2, plus band."""
    lookup = scale.select(F.col("primary_type").alias("_t"), F.col("score").alias("_s"))
    joined = df.join(small_side(lookup), F.col(type_col) == F.col("_t"), "left")
    return (joined.withColumn(out, F.coalesce(F.col("_s"), F.lit(preset.DEFAULT_SEVERITY))
                              .cast("int"))
                  .withColumn("band", severity_band(F.col(out)))
                  .drop("_t", "_s"))


def vocabulary(df: DataFrame, column: str, null_label: str = "UNKNOWN") -> DataFrame:
    """Zero-based codes of the distinct values of ``column`` in code-point order.

    Nulls become ``null_label`` first.  Only the distinct values (not the
    rows) reach the ordering window.
    """
    counts = (df.select(F.coalesce(F.col(column), F.lit(null_label)).alias("value"))
                .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    return counts.select(
        F.lit(column).alias("column_name"), "value",
        (F.row_number().over(Window.orderBy("value")) - 1).cast("int").alias("code"), "n")


def encode(df: DataFrame, vocab: DataFrame, column: str, target: str,
           null_label: str = "UNKNOWN") -> DataFrame:
    """Attach the code of ``column`` from a vocabulary table (unseen values get null)."""
    v = vocab.where(F.col("column_name") == column).select(
        F.col("value").alias("_v"), F.col("code").alias(target))
    return (df.join(small_side(v), F.coalesce(F.col(column), F.lit(null_label)) == F.col("_v"),
                    "left").drop("_v"))
