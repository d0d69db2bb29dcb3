WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
hours AS (
  SELECT meter_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
    CASE WHEN fault_flag = 0 THEN CAST(consumption_kwh AS DECIMAL(18,4)) + CAST(ev_charging_kwh AS DECIMAL(18,4))
      - CAST(solar_generation_kwh AS DECIMAL(18,4)) END AS net
  FROM latest)
SELECT meter_id, month,
  CAST(coalesce(sum(net) FILTER (net > 0), 0) AS DOUBLE) AS import_kwh,
  CAST(coalesce(-sum(net) FILTER (net < 0), 0) AS DOUBLE) AS export_kwh,
  count(net) AS billable_hours, 24 * day(last_day(month)) - count(net) AS missing_hours
FROM hours GROUP BY meter_id, month
