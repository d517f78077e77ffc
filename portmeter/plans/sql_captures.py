"""Reference SQL (DuckDB dialect) for the capture jobs that need no message decoding."""

DUPLICATE_REPLIES_SQL = """
WITH c AS (SELECT DISTINCT capture_id, routerip, ts, payload FROM captures WHERE octet_length(payload) > 0),
r AS (
  SELECT *, first_value(capture_id) OVER w AS fid, first_value(ts) OVER w AS fts,
         count(*) OVER (PARTITION BY routerip, payload) AS n
  FROM c WINDOW w AS (PARTITION BY routerip, payload ORDER BY ts, capture_id)
)
SELECT capture_id, routerip, fid AS first_capture_id, (epoch_us(ts) - epoch_us(fts)) / 1000.0 AS delay_ms
FROM r WHERE n >= 2 AND capture_id <> fid"""
