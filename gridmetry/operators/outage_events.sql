WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
active AS (
  SELECT meter_id, unnest(generate_series(min("timestamp"), max("timestamp"), INTERVAL 1 HOUR)) AS hour
  FROM readings GROUP BY meter_id),
state AS (
  SELECT split_part(a.meter_id, '-', 1) AS region_code, a.hour, count(*) AS active,
    count(*) FILTER (NOT coalesce(l.fault_flag = 0 AND l.consumption_kwh IS NOT NULL, false)) AS meters_out
  FROM active a LEFT JOIN latest l ON l.meter_id = a.meter_id AND l."timestamp" = a.hour GROUP BY 1, 2),
disturbed AS (
  SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY region_code ORDER BY hour) AS run
  FROM state WHERE meters_out >= 2 AND meters_out * 10 >= active)
SELECT region_code, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours,
  max(meters_out) AS max_meters_out, CAST(sum(meters_out) AS BIGINT) AS lost_readings
FROM disturbed GROUP BY region_code, run
