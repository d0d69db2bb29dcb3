WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
measured AS (SELECT meter_id, "timestamp" AS t, consumption_kwh AS v FROM latest WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL),
grid AS (SELECT meter_id, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS t FROM measured GROUP BY meter_id),
sides AS (
  SELECT g.meter_id, g.t, m.v,
    last_value(CASE WHEN m.v IS NOT NULL THEN {'t': m.t, 'v': m.v} END IGNORE NULLS) OVER (same ROWS UNBOUNDED PRECEDING) AS a,
    first_value(CASE WHEN m.v IS NOT NULL THEN {'t': m.t, 'v': m.v} END IGNORE NULLS) OVER (same ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM grid g LEFT JOIN measured m ON m.meter_id = g.meter_id AND m.t = g.t
  WINDOW same AS (PARTITION BY g.meter_id, hour(g.t) ORDER BY g.t))
SELECT meter_id, t AS "timestamp",
  CASE WHEN v IS NOT NULL THEN v WHEN a IS NULL THEN b.v WHEN b IS NULL THEN a.v
    ELSE a.v + (b.v - a.v) * (epoch(t) - epoch(a.t)) / (epoch(b.t) - epoch(a.t)) END AS consumption_kwh,
  CASE WHEN v IS NOT NULL THEN 'measured' WHEN a IS NULL AND b IS NULL THEN 'missing' ELSE 'estimated' END AS status
FROM sides
