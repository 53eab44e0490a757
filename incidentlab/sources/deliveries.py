"""Incident records from delivered CSV files, given line by line.

Files differ in column order and in how they write names, so each line is read by the
header of its own file. Lines that can't be read go to quarantine with one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab import preset
from incidentlab.functions import nan_to_null, parse_incident_time
from incidentlab.operators.lookup import small_side
from incidentlab.sources.csv_folder import n_quotes
from incidentlab.sources.ingest import typed

# A comma, then quoted sections and other text up to the next comma outside quotes. Possessive, as fields can be long.
FIELD = r',((?:"[^"]*+"|[^,"]++)*+)'


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; outer quotes go, a doubled quote becomes one, an empty field null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(raw, lambda x: F.nullif(
        F.when(x.startswith('"'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
         .otherwise(x), F.lit("")))


def headers(lines: DataFrame) -> DataFrame:
    """For each file its number of fields and the place of each required column, from 1.

    Fails when a file lacks a required column or names one twice.
    """
    names = F.transform(split_fields(F.min("line")),
                        lambda x: F.replace(F.lower(F.trim(x)), F.lit(" "), F.lit("_")))
    found = (lines.where("line_no = 1").groupBy("delivery_file").agg(names.alias("names"))
             .select("delivery_file", F.size("names").alias("width"), "names",
                     F.array(*[F.array_position("names", c).cast("int") for c in preset.RAW_COLUMNS]).alias("places")))
    clash = F.size(F.array_distinct(F.array_compact("names"))) < F.size(F.array_compact("names"))
    bad = found.where(F.coalesce(F.array_contains("places", 0) | clash, F.lit(True))).first()
    if bad:
        raise ValueError(f"header of {bad.delivery_file} lacks or repeats a required column: {bad.names}")
    return found.drop("names")


def read_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) from rows of delivery_file, line_no and line, and line_id where there is one.

    Accepted rows have the required columns in their types, ``incident_ts`` and ``updated_ts``.
    Quarantined rows keep the line, with the first reason that applies: the number of fields
    differs from the header's (or there is no header, or a quote is left open), or no id, case number or update time.
    """
    keys = [c for c in ("line_id", "delivery_file", "line_no") if c in lines.columns]
    # The required columns in order, or null for a line that doesn't fit its header. They are exploded, so that a line is
    # split once and not again in each expression that reads a column.
    fits = lambda x: (F.size(x) == F.col("width")) & (n_quotes("line") % 2 == 0)
    placed = F.transform(F.array(split_fields(F.col("line"))), lambda x: F.when(
        fits(x), F.transform("places", lambda place: F.get(x, place - 1))))
    split = (lines.where(F.coalesce("line_no", F.lit(0)) != 1)
             .join(small_side(headers(lines)), "delivery_file", "left")
             .withColumn("values", F.explode(placed)))
    named = split.withColumns({c: F.get("values", F.lit(i)) for i, c in enumerate(preset.RAW_COLUMNS)})
    rows = typed(named).withColumn("reason", F.when(F.col("values").isNull(), "field count").when(F.col("id").isNull(), "id")
                                   .when(F.col("case_number").isNull(), "case_number")
                                   .when(F.col("updated_on").isNull(), "updated_on"))
    accepted = rows.where("reason IS NULL").select(*keys, *preset.RAW_COLUMNS).withColumns({
        "latitude": nan_to_null(F.col("latitude")), "longitude": nan_to_null(F.col("longitude")),
        "incident_ts": parse_incident_time(F.col("date")), "updated_ts": parse_incident_time(F.col("updated_on"))})
    return accepted, rows.where("reason IS NOT NULL").select(*keys, "line", "reason")
