"""Records of real CSV files, whose quoted fields may hold line breaks.

Files are read as lines, so that a large plain file is split over many tasks. Whether a line break ends a
record depends on the quotes before it in the whole file: an odd number means that a field is still open. Quotes
are therefore counted for pieces of each file first, and each piece starts from the sum of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.operators.lookup import small_side
from incidentlab.session import cut_lineage

#: Lines of a piece, as a power of two. Pieces bound what one task sorts, also for a gzip file, which one task reads.
PIECE_LINES = 16


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ``.csv`` and ``.csv.gz`` files under ``folder``, as the text they have in the file.

    Columns: ``delivery_file``, ``line_no`` (the line of the file on which the record starts, from 1) and ``line``.
    Line breaks are kept inside records and dropped at their ends; empty lines between records are skipped.
    A quote that is never closed makes one record of all that follows. Fails when there is no such file.
    """
    piece = F.struct(F.col("_metadata.file_block_start").alias("start"), F.shiftright("at", PIECE_LINES).alias("step"))
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.{csv,csv.gz}").text(folder)
             .withColumn("at", F.monotonically_increasing_id())
             .select(F.col("_metadata.file_path").alias("file"), piece.alias("piece"), "at", "value", n_quotes("value").alias("quotes")))
    if lines.isEmpty():
        raise FileNotFoundError(f"no CSV file with any line under {folder}")
    text = F.regexp_replace("record", r"\r\z", "")
    return join_records(lines).select(
        F.col("file").alias("delivery_file"), "line_no",
        F.when(F.col("line_no") == 1, F.ltrim(text, F.lit("\ufeff"))).otherwise(text).alias("line")).where("line != ''")


def n_quotes(text: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"')))


def join_records(lines: DataFrame) -> DataFrame:
    """Join lines (file, piece, at, value, quotes) to records (file, line_no, record).

    ``piece`` orders the pieces of a file, ``at`` the lines of a piece.
    """
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut_lineage(lines.groupBy("file", "piece").agg(F.count("*").alias("lines"), F.sum("quotes").alias("quotes")).select(
        "file", "piece", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("lines", "quotes")]))

    in_piece = Window.partitionBy("file", "piece").orderBy("at")
    so_far = in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_open = (F.col("quotes_before") + F.sum("quotes").over(so_far) - F.col("quotes")) % 2 == 1
    numbered = lines.join(small_side(pieces), ["file", "piece"]).select(
        "file", "piece", "value", "quotes", (F.col("lines_before") + F.row_number().over(in_piece)).alias("number"), is_open.alias("is_open"), "at")
    parts = numbered.withColumn("line_no", F.max(F.when(~F.col("is_open"), F.col("number"))).over(so_far)).groupBy("file", "piece", "line_no").agg(
        F.sum("quotes").alias("quotes"), F.sort_array(F.collect_list(F.struct("number", "value"))).alias("found"))

    # A record that goes on in later pieces: its parts there have no start of their own.
    whole = F.col("line_no").isNotNull() & (F.col("quotes") % 2 == 0)
    started = F.last("line_no", ignorenulls=True).over(Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rest = parts.where(~whole).withColumn("line_no", started).groupBy("file", "line_no").agg(
        F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    return parts.where(whole).select("file", "line_no", "found").unionByName(rest).select(
        "file", "line_no", F.array_join(F.transform("found", lambda x: x["value"]), "\n").alias("record"))
