"""Keep one lasting table up to date from deliveries, writing only what is new or revised.

The table is a folder of changes that is only ever added to: each refresh appends the records that it
inserts or revises, and the current state is the latest revision of each id. A delivery that comes
again finds its revisions in the table and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def apply_deliveries(rows: DataFrame, table: str, key: str = "id", version: str = "updated_ts") -> DataFrame:
    """Bring the table in folder `table` up to date with `rows`, and return what each month's delivery changed.

    A delivery is all rows whose `version` time falls in one calendar month. Rows without that time must be set
    aside before. Rows without a key count as delivered and skipped. Of rows with the same key and version the
    greatest, column by column, is kept. The folder need not exist yet; its columns are those of `rows`.
    """
    spark = rows.sparkSession
    month = F.trunc(version, "month").alias("month")
    rows.limit(0).write.mode("ignore").parquet(table)
    known = spark.read.schema(rows.schema).parquet(table).groupBy(key).agg(F.max(version).alias("known"))
    n_known = known.count()

    versions = rows.groupBy(key, month).agg(F.count("*").alias("delivered"), F.max(version).alias(version))
    earlier = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    judged = versions.where(F.col(key).isNotNull()).join(known, key, "left").withColumn(
        "known", F.greatest("known", F.max(version).over(earlier)))
    new, newer = F.col("known").isNull(), F.col(version) > F.col("known")

    counts = judged.groupBy("month").agg(F.count_if(new).alias("inserted"), F.count_if(newer).alias("revised"))
    report = rows.groupBy(month).agg(F.count("*").alias("delivered")).join(counts, "month", "left").na.fill(0)
    report = report.collect()  # one row for each month

    changed = judged.where(new | newer).select(key, version)
    records = rows.join(changed, [key, version]).groupBy(key, version).agg(F.max(_sortable(rows)).alias("row"))
    records.select("row.*").write.mode("append").parquet(table)

    size, summary = n_known, []
    for r in sorted(report, key=lambda r: r.month):
        size += r.inserted
        summary.append((r.month, r.delivered, r.inserted, r.revised, r.delivered - r.inserted - r.revised, size))
    return spark.createDataFrame(
        summary, "month date, delivered bigint, inserted bigint, revised bigint, skipped bigint, table_rows bigint")


def current_rows(spark: SparkSession, table: str, key: str = "id", version: str = "updated_ts") -> DataFrame:
    """The latest revision of each record of the table."""
    changes = spark.read.parquet(table)
    return changes.groupBy(key).agg(F.max_by(_sortable(changes), F.col(version)).alias("row")).select("row.*")


def _sortable(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])
