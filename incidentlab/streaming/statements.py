"""Statements of the streaming results over DuckDB views, used to check the jobs."""

REQUEST_RATE_SQL = """
SELECT date_trunc('minute', ts) AS window_start, endpoint, cluster_id, count(*) AS requests,
       count(*) / 60.0 AS rate
FROM request_log GROUP BY 1, 2, 3"""

LATENCY_QUANTILES_SQL = """
WITH c AS (
  SELECT date_trunc('minute', ts) AS window_start, endpoint, count(*) AS total,
         [count(*) FILTER (WHERE latency_s <= 0.01),
                count(*) FILTER (WHERE latency_s <= 0.025),
                count(*) FILTER (WHERE latency_s <= 0.05),
                count(*) FILTER (WHERE latency_s <= 0.1),
                count(*) FILTER (WHERE latency_s <= 0.25),
                count(*) FILTER (WHERE latency_s <= 0.5),
                count(*) FILTER (WHERE latency_s <= 1.0),
                count(*) FILTER (WHERE latency_s <= 2.5)] AS cum
  FROM request_log GROUP BY 1, 2),
e AS (SELECT [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5] AS up),
q(q, name) AS (VALUES (0.5, 'p50'), (0.95, 'p95'), (0.99, 'p99')),
f AS (SELECT c.window_start, c.endpoint, c.total, q.q, q.name,
             min(i.i) FILTER (WHERE c.cum[i.i] >= q.q * c.total) AS fi, any_value(c.cum) AS cum
      FROM c, q, range(1, 9) i(i) GROUP BY 1, 2, 3, 4, 5),
v AS (SELECT f.*, CASE WHEN fi IS NULL THEN 2.5
        ELSE (CASE WHEN fi = 1 THEN 0.0 ELSE e.up[fi - 1] END)
             + (e.up[fi] - CASE WHEN fi = 1 THEN 0.0 ELSE e.up[fi - 1] END)
             * (q * total - CASE WHEN fi = 1 THEN 0 ELSE cum[fi - 1] END)
             / (cum[fi] - CASE WHEN fi = 1 THEN 0 ELSE cum[fi - 1] END) END AS val
      FROM f, e)
SELECT window_start, endpoint, total, max(val) FILTER (WHERE name = 'p50') AS p50,
       max(val) FILTER (WHERE name = 'p95') AS p95, max(val) FILTER (WHERE name = 'p99') AS p99
FROM v GROUP BY 1, 2, 3"""

DRIFT_EVENT_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, f AS feature, count(*) AS detections
FROM (SELECT ts, unnest(drifted_features) AS f FROM request_log) GROUP BY 1, 2"""
