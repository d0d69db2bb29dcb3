WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
t AS (SELECT meter_id, CAST(month(d) AS INTEGER) AS month, solar_generation_kwh AS s,
        greatest(0.0, 1.8 * sin(pi() * (h - 6) / 12.0)
                      * (0.5 + 0.5 * cos(2 * pi() / 365.0 * (dayofyear(d) - 1 - 172)))) AS e
      FROM clean WHERE h BETWEEN 6 AND 18 AND solar_generation_kwh IS NOT NULL),
g AS (SELECT meter_id, month, sum(CAST(CAST(s AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS u, sum(e) AS expected_kwh FROM t GROUP BY meter_id, month)
SELECT meter_id, month, CAST(u AS DOUBLE) / 10000 AS actual_kwh, expected_kwh,
  (CAST(u AS DOUBLE) / 10000) / expected_kwh AS yield_ratio
FROM g WHERE u > 0
