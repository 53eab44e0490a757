"""SQL statement of the incident views, for checking the DataFrame jobs in DuckDB.

``INCIDENTS_CTE`` defines ``parsed``, ``latest`` (one row per case number),
``incidents`` (date parsed, calendar parts) and ``valid_incidents`` (inside the
city box) over a view named ``incident_reports``.
"""

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_US = r"'^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$'"
_ISO = r"'^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$'"


def parse_sql(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"""(CASE
  WHEN regexp_matches({t}, {_US})
       AND CAST(regexp_extract({t}, {_US}, 4) AS INT) BETWEEN 1 AND 12
    THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p')
  WHEN regexp_matches({t}, {_US})
       AND CAST(regexp_extract({t}, {_US}, 4) AS INT) = 0
       AND regexp_extract({t}, {_US}, 7) = 'AM'
    THEN try_strptime(regexp_replace({t}, ' 00:', ' 12:'), '%m/%d/%Y %I:%M:%S %p')
  WHEN regexp_matches({t}, {_ISO})
    THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
END)"""


INCIDENTS_CTE = f"""
parsed AS (
  SELECT *, {parse_sql('date')} AS incident_ts, {parse_sql('updated_on')} AS updated_ts
  FROM incident_reports
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY case_number
      ORDER BY incident_ts DESC NULLS LAST, id ASC, updated_ts DESC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1
),
incidents AS (
  SELECT *, CAST(hour(incident_ts) AS INT) AS hour,
         CAST(isodow(incident_ts) - 1 AS INT) AS weekday,
         CAST(month(incident_ts) AS INT) AS month,
         CAST(year(incident_ts) AS INT) AS event_year,
         CASE WHEN month(incident_ts) IN (12, 1, 2) THEN 'Winter'
              WHEN month(incident_ts) IN (3, 4, 5) THEN 'Spring'
              WHEN month(incident_ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
         isodow(incident_ts) >= 6 AS is_weekend,
         coalesce(lower({_TRIM.format(c='arrest')}) IN ('true', '1'), false) AS arrest_flag,
         coalesce(lower({_TRIM.format(c='domestic')}) IN ('true', '1'), false) AS domestic_flag
  FROM latest WHERE incident_ts IS NOT NULL
),
valid_incidents AS (
  SELECT * FROM incidents
  WHERE latitude BETWEEN 41.6 AND 42.0 AND longitude BETWEEN -87.9 AND -87.5
    AND NOT isnan(latitude) AND NOT isnan(longitude)
),
scored AS (
  SELECT i.*, coalesce(s.score, 2) AS severity,
         CASE WHEN coalesce(s.score, 2) > 0 AND coalesce(s.score, 2) <= 3 THEN 'Low (1-3)'
              WHEN coalesce(s.score, 2) > 3 AND coalesce(s.score, 2) <= 6 THEN 'Medium (4-6)'
              WHEN coalesce(s.score, 2) > 6 AND coalesce(s.score, 2) <= 10 THEN 'High (7-10)'
         END AS band
  FROM incidents i LEFT JOIN severity_scale s ON i.primary_type = s.primary_type
)
"""


def with_incidents(body: str) -> str:
    """Prefix a statement with the incident view definitions."""
    return "WITH " + INCIDENTS_CTE.strip() + "\n" + body
