WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
grid AS (
  SELECT CAST("timestamp" AS DATE) AS date, round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS load
  FROM latest
  WHERE fault_flag = 0 AND region IS NOT NULL AND consumption_kwh IS NOT NULL AND solar_generation_kwh IS NOT NULL
    AND ev_charging_kwh IS NOT NULL AND voltage_v IS NOT NULL AND temperature_c IS NOT NULL
  GROUP BY CAST("timestamp" AS DATE), hour("timestamp")),
peak AS (SELECT date, CAST(max(load) AS DOUBLE) AS peak FROM grid GROUP BY date),
days AS (
  SELECT w.date, avg(observed_temperature_c) AS observed, avg(forecast_temperature_c) AS forecast, any_value(peak) AS y,
    CAST(dayofweek(w.date) + 1 AS DOUBLE) AS x2, CAST(month(w.date) AS DOUBLE) AS x3,
    CASE WHEN dayofweek(w.date) IN (0, 6) THEN 1.0 ELSE 0.0 END::DOUBLE AS x4,
    ((CAST(strftime(w.date, '%Y%m%d') AS BIGINT) + 42) * 2654435761 % 4294967296) % 100 < 80
      AND any_value(peak) IS NOT NULL AND avg(observed_temperature_c) IS NOT NULL AS learns
  FROM weather w LEFT JOIN peak ON peak.date = w.date GROUP BY w.date),
tr AS (SELECT *, observed AS x1 FROM days WHERE learns),
mom AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(x4) AS m4, max(x1) - min(x1) AS r1, max(x2) - min(x2) AS r2, max(x3) - min(x3) AS r3, max(x4) - min(x4) AS r4, covar_pop(x1, x1) AS c1_1, covar_pop(x1, x2) AS c1_2, covar_pop(x1, x3) AS c1_3, covar_pop(x1, x4) AS c1_4, covar_pop(x1, y) AS c1_y, covar_pop(x2, x1) AS c2_1, covar_pop(x2, x2) AS c2_2, covar_pop(x2, x3) AS c2_3, covar_pop(x2, x4) AS c2_4, covar_pop(x2, y) AS c2_y, covar_pop(x3, x1) AS c3_1, covar_pop(x3, x2) AS c3_2, covar_pop(x3, x3) AS c3_3, covar_pop(x3, x4) AS c3_4, covar_pop(x3, y) AS c3_y, covar_pop(x4, x1) AS c4_1, covar_pop(x4, x2) AS c4_2, covar_pop(x4, x3) AS c4_3, covar_pop(x4, x4) AS c4_4, covar_pop(x4, y) AS c4_y FROM tr),
ge AS (
  WITH RECURSIVE g(k, a) AS (
    SELECT 1, [
    [CASE WHEN r1 = 0 THEN 1.0 ELSE c1_1 END, CASE WHEN r1 = 0 OR r2 = 0 THEN 0.0 ELSE c1_2 END, CASE WHEN r1 = 0 OR r3 = 0 THEN 0.0 ELSE c1_3 END, CASE WHEN r1 = 0 OR r4 = 0 THEN 0.0 ELSE c1_4 END, CASE WHEN r1 = 0 THEN 0.0 ELSE c1_y END],
    [CASE WHEN r2 = 0 OR r1 = 0 THEN 0.0 ELSE c2_1 END, CASE WHEN r2 = 0 THEN 1.0 ELSE c2_2 END, CASE WHEN r2 = 0 OR r3 = 0 THEN 0.0 ELSE c2_3 END, CASE WHEN r2 = 0 OR r4 = 0 THEN 0.0 ELSE c2_4 END, CASE WHEN r2 = 0 THEN 0.0 ELSE c2_y END],
    [CASE WHEN r3 = 0 OR r1 = 0 THEN 0.0 ELSE c3_1 END, CASE WHEN r3 = 0 OR r2 = 0 THEN 0.0 ELSE c3_2 END, CASE WHEN r3 = 0 THEN 1.0 ELSE c3_3 END, CASE WHEN r3 = 0 OR r4 = 0 THEN 0.0 ELSE c3_4 END, CASE WHEN r3 = 0 THEN 0.0 ELSE c3_y END],
    [CASE WHEN r4 = 0 OR r1 = 0 THEN 0.0 ELSE c4_1 END, CASE WHEN r4 = 0 OR r2 = 0 THEN 0.0 ELSE c4_2 END, CASE WHEN r4 = 0 OR r3 = 0 THEN 0.0 ELSE c4_3 END, CASE WHEN r4 = 0 THEN 1.0 ELSE c4_4 END, CASE WHEN r4 = 0 THEN 0.0 ELSE c4_y END]]
    FROM mom
    UNION ALL
    SELECT k + 1,
      list_transform(a, lambda r, i: CASE WHEN i = k THEN list_transform(r, lambda v: v / a[k][k])
                                          ELSE list_transform(r, lambda v, j: v - r[k] / a[k][k] * a[k][j]) END)
    FROM g WHERE k <= 4)
  SELECT list_transform(a, lambda r: r[5]) AS b FROM g WHERE k = 5
),
coef AS (SELECT b, my - (b[1] * m1 + b[2] * m2 + b[3] * m3 + b[4] * m4) AS intercept, n FROM ge, mom)
SELECT date, y AS peak_grid_demand_kwh, intercept + b[1] * forecast + b[2] * x2 + b[3] * x3 + b[4] * x4 AS prediction
FROM days, coef WHERE NOT learns AND forecast IS NOT NULL
