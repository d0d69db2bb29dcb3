WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
days AS (
  SELECT meter_id, CAST(sum(CAST(consumption_kwh AS DECIMAL(18,4))) AS DOUBLE) AS load,
    greatest(0, 10 - CAST(sum(CAST(temperature_c AS DECIMAL(18,4))) AS DOUBLE) / 24) AS cold
  FROM latest WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL AND temperature_c IS NOT NULL
  GROUP BY meter_id, CAST("timestamp" AS DATE) HAVING count(*) = 24),
centred AS (
  SELECT *, load - avg(load) OVER (PARTITION BY meter_id) AS y, cold - avg(cold) OVER (PARTITION BY meter_id) AS x FROM days),
lines AS (
  SELECT meter_id, count(*) AS days, min(cold) < max(cold) AS sloped, min(load) < max(load) AS varied,
    sum(x * y) / sum(x * x) AS slope, avg(load) - avg(cold) * sum(x * y) / sum(x * x) AS base,
    sum(x * y) * sum(x * y) / (sum(x * x) * sum(y * y)) AS fit
  FROM centred GROUP BY meter_id)
SELECT meter_id, days, CASE WHEN sloped THEN base END AS base_kwh, CASE WHEN sloped THEN slope END AS kwh_per_degree,
  CASE WHEN sloped AND base <> 0 THEN slope / base END AS relative_response, CASE WHEN sloped AND varied THEN fit END AS r2
FROM lines
