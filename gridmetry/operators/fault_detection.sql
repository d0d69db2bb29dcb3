WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
usual AS (
  SELECT meter_id, hour("timestamp") AS h, list_sort(list(consumption_kwh))[(count(*) + 1) // 2] AS usual_kwh
  FROM latest WHERE consumption_kwh IS NOT NULL GROUP BY meter_id, h)
SELECT l.meter_id, l."timestamp", CASE WHEN consumption_kwh = 0 THEN 'dropout' ELSE 'spike' END AS kind,
  l.consumption_kwh, u.usual_kwh, l.fault_flag
FROM latest l JOIN usual u ON u.meter_id = l.meter_id AND u.h = hour(l."timestamp")
WHERE usual_kwh > 0
  AND (consumption_kwh = 0 OR CAST(consumption_kwh AS DECIMAL(18,4)) >= 3 * CAST(usual_kwh AS DECIMAL(18,4)))
