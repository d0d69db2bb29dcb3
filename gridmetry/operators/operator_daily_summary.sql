WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
)
SELECT g.operator_name, c.d AS date,
  CAST(round(sum(CAST(c.consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_consumption_kwh,
  count(DISTINCT c.meter_id) AS meters, count(DISTINCT c.region) AS regions
FROM clean c JOIN grid_regions g ON c.region = g.region
GROUP BY 1, 2
