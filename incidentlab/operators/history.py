"""What happened in the same area shortly before each incident.

A window frame that slides over 30 days would be summed anew for every row. Here each moment
enters a running total when it has passed and leaves it again when it is too old, so the work is
linear. The totals are kept by area and month: a busy area is spread over as many tasks as it has
months, and only the months' totals are carried on from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def with_recent_history(events: DataFrame, area: str, value: str, time: str = "incident_ts", days: int = 30) -> DataFrame:
    """Events with the number and mean `value` of those in their area up to `days` before.

    Adds `<area>_n` (0 without earlier events) and `<area>_<value>` (null without them). Events at the same
    time don't count for each other. Both columns are null where the area is. `value` is an integer column.
    """
    micros = F.unix_micros(F.col(time).cast("timestamp"))
    moments = events.where(F.col(area).isNotNull()).groupBy(F.col(area).alias("_area"), micros.alias("_at")).agg(
        F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    changes = moments.select("_area", F.inline(F.array(
        F.struct(F.col("_at"), F.col("_n"), F.col("_sum")),
        F.struct((F.col("_at") + days * MICROS_PER_DAY).alias("_at"), (-F.col("_n")).alias("_n"), (-F.col("_sum")).alias("_sum")))))
    changes = changes.withColumn("_month", F.floor(F.col("_at") / (30 * MICROS_PER_DAY)))

    months = changes.groupBy("_area", "_month").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    earlier_months = Window.partitionBy("_area").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("_area", "_month", _total("_n", earlier_months).alias("_n0"), _total("_sum", earlier_months).alias("_sum0"))

    before = Window.partitionBy("_area", "_month").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    running = changes.select("_area", "_month", "_at", _total("_n", before).alias("_n"), _total("_sum", before).alias("_sum"))
    history = running.distinct().join(carried, ["_area", "_month"]).select(
        "_area", "_at", (F.col("_n") + F.col("_n0")).alias("_n"), (F.col("_sum") + F.col("_sum0")).alias("_sum"))

    found = events.join(history, (F.col(area) == F.col("_area")) & (micros == F.col("_at")), "left")
    return found.withColumns({
        f"{area}_n": F.col("_n"),
        f"{area}_{value}": F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")),
    }).drop("_area", "_at", "_n", "_sum")


def _total(column: str, window) -> F.Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))
