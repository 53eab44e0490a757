"""Scalar column expressions for incident records.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlab import preset

US_TIME = r"^\d\d/\d\d/\d{4} ((0[1-9]|1[0-2])(:[0-5]\d){2} [AP]M|00(:[0-5]\d){2} AM)\z"
ISO_TIME = r"^\d{4}-\d\d-\d\d \d\d(:[0-5]\d){2}\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(" \t\n\r\f\u000b"))


def parse_incident_time(c: Column) -> Column:
    """Parse incident text times to ``timestamp_ntz``; anything else is null.

    Accepted, after trimming: ``MM/dd/yyyy hh:mm:ss AM|PM`` with hour 01-12;
    the same with hour 00 and AM, read as hour 0; ``yyyy-MM-dd HH:mm:ss``.
    Impossible dates and hours such as ``13:30:00 PM`` give null.  A pattern
    decides the shape; the fields are then cast as one ISO text, which is much faster
    than date formatters and does not depend on the session zone.
    """
    t = strip_ws(c)
    hour12 = F.substring(t, 12, 2)
    us = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2), F.lit(" "),
                  F.when(hour12 == "12", "00").otherwise(hour12), F.substring(t, 14, 6)).try_cast("timestamp_ntz")
    return (F.when(t.rlike(US_TIME), F.when(t.endswith("PM"), us + F.expr("INTERVAL 12 HOURS")).otherwise(us))
            .when(t.rlike(ISO_TIME), t.try_cast("timestamp_ntz")))


def coerce_flag(c: Column) -> Column:
    """Text flag to boolean: trimmed, lower-cased 'true' or '1' is true; all else false."""
    return F.coalesce(F.lower(strip_ws(c.cast("string"))).isin("true", "1"), F.lit(False))


def strict_flag(c: Column) -> Column:
    """Flag for rate checks: lower-cased (not trimmed) 'true' is 1, 'false' is 0, else null."""
    low = F.lower(c.cast("string"))
    return F.when(low == "true", F.lit(1.0)).when(low == "false", F.lit(0.0))


def bool_to_int(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def season(month: Column) -> Column:
    """December-February Winter, March-May Spring, June-August Summer, else Fall."""
    return (F.when(month.isin(12, 1, 2), "Winter")
            .when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer")
            .when(month.isin(9, 10, 11), "Fall"))


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*value/period."""
    angle = value.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def severity_band(score: Column) -> Column:
    """Right-closed bands (0,3], (3,6], (6,10]; null outside (0, 10]."""
    out = F.lit(None).cast("string")
    expr = None
    for lo, hi, label in preset.BANDS:
        cond = (score > lo) & (score <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(out)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def in_city_box(lat: Column, lon: Column) -> Column:
    """Inclusive box test; null or NaN coordinates fail."""
    return (F.coalesce(lat.between(preset.LAT_MIN, preset.LAT_MAX) & ~F.isnan(lat), F.lit(False))
            & F.coalesce(lon.between(preset.LON_MIN, preset.LON_MAX) & ~F.isnan(lon), F.lit(False)))
