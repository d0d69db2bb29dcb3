WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
)
SELECT 'date_region' AS level, d AS date, region, CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_consumption_kwh
FROM clean GROUP BY d, region
UNION ALL
SELECT 'date', d, CAST(NULL AS VARCHAR), CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) FROM clean GROUP BY d
UNION ALL
SELECT 'all', CAST(NULL AS DATE), CAST(NULL AS VARCHAR), CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) FROM clean
HAVING count(*) > 0
