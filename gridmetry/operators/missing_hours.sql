SELECT meter_id, CAST("timestamp" AS DATE) AS date,
  CAST(count(DISTINCT hour("timestamp")) AS INTEGER) AS distinct_hours,
  CAST(24 - count(DISTINCT hour("timestamp")) AS INTEGER) AS missing_hours
FROM readings GROUP BY 1, 2
HAVING count(DISTINCT hour("timestamp")) < 24
