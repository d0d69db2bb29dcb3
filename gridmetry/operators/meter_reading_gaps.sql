WITH ts AS (SELECT DISTINCT meter_id, "timestamp" FROM readings),
g AS (SELECT meter_id, "timestamp",
        lag("timestamp") OVER (PARTITION BY meter_id ORDER BY "timestamp") AS prev FROM ts)
SELECT meter_id, prev + INTERVAL 1 HOUR AS gap_start, "timestamp" - INTERVAL 1 HOUR AS gap_end,
  CAST(date_diff('hour', prev, "timestamp") - 1 AS BIGINT) AS gap_hours
FROM g WHERE prev IS NOT NULL AND date_diff('hour', prev, "timestamp") > 1
