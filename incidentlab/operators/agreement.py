"""How far two groupings of the same rows agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def adjusted_rand(table: DataFrame, by: list[str], first: str, second: str, n: str = "n") -> DataFrame:
    """Adjusted Rand index for each value of `by`, from the counts of a contingency table.

    It is 1 when both labels group the rows alike, whatever the labels are called, and near 0 for unrelated ones.
    Where the index has no spread (all rows in one group, or each alone, in both), it is 1.
    """
    def pairs(count: Column) -> Column:
        return count.cast("double") * (count - 1) / 2

    def side(label: str, name: str) -> DataFrame:
        return table.groupBy(*by, label).agg(F.sum(n).alias("_n")).groupBy(*by).agg(F.sum(pairs(F.col("_n"))).alias(name))

    cells = table.groupBy(*by).agg(F.sum(pairs(F.col(n))).alias("both"), pairs(F.sum(n)).alias("all"))
    sums = cells.join(side(first, "a"), by).join(side(second, "b"), by)
    chance, most = F.try_divide(F.col("a") * F.col("b"), "all"), (F.col("a") + F.col("b")) / 2
    index = F.try_divide(F.col("both") - chance, most - chance)
    return sums.select(*by, F.coalesce(index, F.lit(1.0)).alias("agreement"))
