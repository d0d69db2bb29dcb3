WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
roll AS (
  SELECT d AS date, CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_daily_kwh,
         max(consumption_kwh) AS peak_reading_kwh,
         CAST(sum(CAST(CAST(temperature_c AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS DOUBLE) / (count(temperature_c) * 10000.0) AS temperature_c,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(month(d) AS INTEGER) AS month,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM clean GROUP BY d
),
grid AS (
  SELECT d AS date, h AS hour, CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS load FROM clean GROUP BY d, h
),
peak AS (
  SELECT date, load AS peak_grid_demand_kwh FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY load DESC NULLS LAST, hour) AS rn FROM grid)
  WHERE rn = 1
),
daily AS (
  SELECT r.date, total_daily_kwh, peak_reading_kwh, temperature_c, day_of_week, month, is_weekend,
         peak_grid_demand_kwh
  FROM roll r JOIN peak p ON r.date = p.date
)
SELECT date,
  [CAST(temperature_c AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(month AS DOUBLE),
   CAST(is_weekend AS DOUBLE), CAST(total_daily_kwh AS DOUBLE)] AS features,
  peak_grid_demand_kwh
FROM daily
WHERE temperature_c IS NOT NULL AND total_daily_kwh IS NOT NULL
