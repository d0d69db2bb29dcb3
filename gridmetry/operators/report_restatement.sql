WITH r AS (
  SELECT *, CAST("timestamp" AS DATE) AS date,
    received_at <= CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) + INTERVAL 36 HOUR AS early
  FROM readings),
first AS (
  SELECT * FROM r WHERE early
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
final AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
a AS (
  SELECT date, region, round(sum(coalesce(CAST(consumption_kwh AS DECIMAL(18,4)), 0)), 2) AS kwh
  FROM first WHERE fault_flag = 0 GROUP BY date, region),
b AS (
  SELECT date, region, round(sum(coalesce(CAST(consumption_kwh AS DECIMAL(18,4)), 0)), 2) AS kwh
  FROM final WHERE fault_flag = 0 GROUP BY date, region)
SELECT coalesce(a.date, b.date) AS date, coalesce(a.region, b.region) AS region,
  CAST(coalesce(a.kwh, 0) AS DOUBLE) AS first_kwh, CAST(coalesce(b.kwh, 0) AS DOUBLE) AS final_kwh,
  CAST(coalesce(b.kwh, 0) - coalesce(a.kwh, 0) AS DOUBLE) AS change_kwh
FROM a FULL JOIN b ON a.date = b.date AND a.region IS NOT DISTINCT FROM b.region
