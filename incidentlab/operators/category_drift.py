"""Shifts in the mix of categories between two periods, by Pearson's chi-squared test."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab import preset


def chi_squared_tail(statistic: float, freedom: int) -> float:
    """Chance of a chi-squared value above `statistic`, as the finite sum that holds for whole degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    start = 0.5 if freedom % 2 else 0.0
    terms = (math.exp((i + start) * math.log(half) - half - math.lgamma(i + start + 1)) for i in range(math.floor(freedom / 2)))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if freedom % 2 else 0.0))


def category_shift(values: DataFrame, min_values: int = preset.DRIFT_MIN_VALUES, alpha: float = preset.DRIFT_P) -> DataFrame:
    """Counts, shares and drift test of each (feature, value).

    `values` has `feature`, `value` (text; nulls are left out) and `current` (false for the reference period). No drift
    is reported for a feature with a single value, or with fewer than `min_values` rows in either period.
    """
    tail = F.udf(chi_squared_tail, "double", useArrow=False)
    counts = values.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count_if(~F.col("current")).alias("n_ref"), F.count_if("current").alias("n_cur"))
    totals = counts.groupBy("feature").agg(
        F.sum("n_ref").alias("all_ref"), F.sum("n_cur").alias("all_cur"), F.count("*").alias("n_values"))
    shares = counts.join(totals, "feature").withColumns({
        "ref_share": F.try_divide("n_ref", "all_ref"), "cur_share": F.try_divide("n_cur", "all_cur")})

    # With two periods, a value's part of the statistic depends only on how far its two shares lie apart.
    apart = F.col("ref_share") - F.col("cur_share")
    weight = F.col("all_ref").cast("double") * F.col("all_cur") / (F.col("n_ref") + F.col("n_cur"))
    tested = shares.groupBy("feature").agg(
        F.sum(apart * apart * weight).alias("chi"), F.first("n_values").alias("n_values"),
        F.least(F.first("all_ref"), F.first("all_cur")).alias("fewest"))
    enough = (F.col("n_values") > 1) & (F.col("fewest") >= min_values)
    tested = tested.select("feature", F.when(enough, F.col("chi")).otherwise(0.0).alias("chi"),
                           F.when(enough, F.col("n_values") - 1).otherwise(1).alias("freedom"))
    tested = tested.withColumn("p", tail("chi", "freedom"))
    return shares.join(tested, "feature").select(
        "feature", "value", "n_ref", "n_cur", "ref_share", "cur_share", F.round("chi", 4).alias("statistic"),
        F.round("p", 4).alias("p_value"), (F.col("p") < alpha).alias("drift_detected"))
