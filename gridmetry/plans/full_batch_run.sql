WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) AS rn
    FROM readings) WHERE rn = 1
),
landed AS (
  SELECT * FROM latest
  WHERE "timestamp" IS NOT NULL AND meter_id IS NOT NULL AND region IS NOT NULL
    AND consumption_kwh IS NOT NULL AND solar_generation_kwh IS NOT NULL
    AND ev_charging_kwh IS NOT NULL AND voltage_v IS NOT NULL
    AND temperature_c IS NOT NULL AND fault_flag IN (0, 1)
),
clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM landed WHERE fault_flag = 0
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
),
sp AS (SELECT *, CAST(((CAST(strftime(date, '%Y%m%d') AS BIGINT) + 42) * 2654435761 % 4294967296) % 100 AS INTEGER) AS bucket FROM daily
       WHERE temperature_c IS NOT NULL AND total_daily_kwh IS NOT NULL)
SELECT * FROM (VALUES
  ('quarantine', (SELECT count(*) FROM landed WHERE fault_flag = 1)),
  ('daily_region_summary', (SELECT count(*) FROM (SELECT DISTINCT d, region FROM clean))),
  ('hourly_load_profile', (SELECT count(*) FROM (SELECT DISTINCT region, h FROM clean))),
  ('peak_demand_per_day', (SELECT count(DISTINCT d) FROM clean)),
  ('peak_demand_predictions', (SELECT count(*) FROM sp WHERE bucket >= 80)),
  ('model_metrics', 10),
  ('daily_consumption_trend', (SELECT count(DISTINCT d) FROM clean))
) AS t(output, rows)
