"""Column expressions: JVM-side building blocks used by every job."""

from incidentlab.functions.columns import (
    bool_to_int, coerce_flag, cyclical, in_city_box, nan_to_null, parse_incident_time,
    season, severity_band, strict_flag, strip_ws, weekday_monday0,
)

__all__ = [
    "bool_to_int", "coerce_flag", "cyclical", "in_city_box", "nan_to_null",
    "parse_incident_time", "season", "severity_band", "strict_flag", "strip_ws",
    "weekday_monday0",
]
