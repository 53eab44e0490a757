"""The shared incident views every job starts from.

* ``latest_per_case``: one record per case number (newest incident, then the
  smallest id, then the latest revision), as an aggregation so that map-side
  partial aggregation absorbs hot keys.
* ``incidents``: deduplicated records whose date parses, with calendar parts.
* ``valid_incidents``: ``incidents`` inside the inclusive city box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.functions import (
    in_city_box, nan_to_null, parse_incident_time, season, weekday_monday0,
)

_FAR = 9_000_000_000_000_000  # larger than any microsecond timestamp


#: Columns that decide between records with the same times and id, whatever a job reads, so that
#: all jobs keep the same record.
TIE_BREAK = ("date", "updated_on", "primary_type", "arrest", "latitude", "longitude")


def recency_key(ts: Column, rid: Column, updated: Column, rest: Column | None = None) -> Column:
    """Sort key whose minimum is the kept record: newest ts (nulls last),
    smallest id, newest update (nulls last); ``rest`` makes the
    choice among otherwise tied rows deterministic."""
    parts = [
        ts.isNull().alias("ts_missing"),
        F.coalesce(-F.unix_micros(ts.cast("timestamp")), F.lit(0)).alias("ts_desc"),
        rid.alias("id"),
        F.coalesce(-F.unix_micros(updated.cast("timestamp")), F.lit(_FAR)).alias("upd_desc"),
    ]
    if rest is not None:
        parts.append(rest.alias("row"))
    return F.struct(*parts)


def with_parsed_times(raw: DataFrame) -> DataFrame:
    return (raw.withColumn("incident_ts", parse_incident_time(F.col("date")))
               .withColumn("updated_ts", parse_incident_time(F.col("updated_on"))))


def latest_per_case(raw: DataFrame, key: str = "case_number",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (nulls form one group) chosen by ``recency_key``.

    Adds ``incident_ts`` and ``updated_ts``; all input columns are kept as is.
    ``min_by`` is a declarative aggregate, so each partition pre-reduces its
    rows before the shuffle and a hot key costs one row per map task.
    """
    ties = [c for c in TIE_BREAK if c in raw.columns]
    if keep is not None:
        needed = list(dict.fromkeys([key, "id", "date", "updated_on", *keep]))
        raw = raw.select(*dict.fromkeys(needed + ties))
    parsed = with_parsed_times(raw)
    cols = [c for c in parsed.columns if keep is None or c not in ties or c in needed]
    row = F.struct(*[F.col(c) for c in cols])
    order = recency_key(F.col("incident_ts"), F.col("id"), F.col("updated_ts"), F.struct(*ties))
    kept = parsed.groupBy(key).agg(F.min_by(row, order).alias("r"))
    return kept.select("r.*")


def with_calendar(df: DataFrame, ts: str = "incident_ts") -> DataFrame:
    t = F.col(ts)
    return df.withColumns({
        "hour": F.hour(t),
        "weekday": weekday_monday0(t),
        "month": F.month(t),
        "event_year": F.year(t),
    }).withColumns({
        "season": season(F.col("month")),
        "is_weekend": F.col("weekday").isin(5, 6),
    })


def incidents(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Deduplicated incidents whose date parses, with calendar parts.

    ``keep`` names the source columns to carry (all when None); naming them
    lets the Parquet scan read only those columns.
    """
    return with_calendar(latest_per_case(raw, keep=keep)
                         .where(F.col("incident_ts").isNotNull()))


def valid_incidents(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``incidents`` whose coordinates lie in the inclusive city box."""
    if keep is not None:
        keep = list(dict.fromkeys(list(keep) + ["latitude", "longitude"]))
    inc = incidents(raw, keep)
    return (inc.withColumns({"latitude": nan_to_null(F.col("latitude")),
                             "longitude": nan_to_null(F.col("longitude"))})
               .where(in_city_box(F.col("latitude"), F.col("longitude"))))
