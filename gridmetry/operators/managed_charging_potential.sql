WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
hours AS (
  SELECT region, CAST("timestamp" - INTERVAL 2 HOUR AS DATE) AS night, "timestamp",
    sum(CAST(consumption_kwh AS DECIMAL(18,4))) AS home, sum(CAST(ev_charging_kwh AS DECIMAL(18,4))) AS ev
  FROM latest
  WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL AND ev_charging_kwh IS NOT NULL AND (hour("timestamp") >= 18 OR hour("timestamp") < 2)
  GROUP BY ALL)
SELECT region, night, CAST(sum(ev) AS DOUBLE) AS ev_kwh, CAST(max(home + ev) AS DOUBLE) AS peak_kwh,
  greatest(CAST(max(home) AS DOUBLE), CAST(sum(home + ev) AS DOUBLE) / 8) AS managed_peak_kwh
FROM hours GROUP BY region, night HAVING count(*) = 8
