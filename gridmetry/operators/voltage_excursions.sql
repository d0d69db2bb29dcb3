SELECT meter_id, CAST("timestamp" AS DATE) AS date,
  count(*) FILTER (WHERE voltage_v < 225.0 OR voltage_v > 235.0) AS excursions,
  min(voltage_v) AS min_voltage_v, max(voltage_v) AS max_voltage_v
FROM readings GROUP BY 1, 2
HAVING count(*) FILTER (WHERE voltage_v < 225.0 OR voltage_v > 235.0) > 0
