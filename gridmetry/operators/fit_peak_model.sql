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
),
sp AS (
  SELECT *, CAST(((CAST(strftime(date, '%Y%m%d') AS BIGINT) + 42) * 2654435761 % 4294967296) % 100 AS INTEGER) AS bucket,
         CAST(temperature_c AS DOUBLE) AS x1,
         CAST(day_of_week AS DOUBLE) AS x2,
         CAST(month AS DOUBLE) AS x3,
         CAST(is_weekend AS DOUBLE) AS x4,
         CAST(total_daily_kwh AS DOUBLE) AS x5
  FROM daily WHERE temperature_c IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL AND is_weekend IS NOT NULL AND total_daily_kwh IS NOT NULL
),
tr AS (SELECT sp.*, CAST(peak_grid_demand_kwh AS DOUBLE) AS y FROM sp WHERE (bucket < 80) AND peak_grid_demand_kwh IS NOT NULL),
mom AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(x4) AS m4, avg(x5) AS m5, max(x1) - min(x1) AS r1, max(x2) - min(x2) AS r2, max(x3) - min(x3) AS r3, max(x4) - min(x4) AS r4, max(x5) - min(x5) AS r5, covar_pop(x1, x1) AS c1_1, covar_pop(x1, x2) AS c1_2, covar_pop(x1, x3) AS c1_3, covar_pop(x1, x4) AS c1_4, covar_pop(x1, x5) AS c1_5, covar_pop(x1, y) AS c1_y, covar_pop(x2, x1) AS c2_1, covar_pop(x2, x2) AS c2_2, covar_pop(x2, x3) AS c2_3, covar_pop(x2, x4) AS c2_4, covar_pop(x2, x5) AS c2_5, covar_pop(x2, y) AS c2_y, covar_pop(x3, x1) AS c3_1, covar_pop(x3, x2) AS c3_2, covar_pop(x3, x3) AS c3_3, covar_pop(x3, x4) AS c3_4, covar_pop(x3, x5) AS c3_5, covar_pop(x3, y) AS c3_y, covar_pop(x4, x1) AS c4_1, covar_pop(x4, x2) AS c4_2, covar_pop(x4, x3) AS c4_3, covar_pop(x4, x4) AS c4_4, covar_pop(x4, x5) AS c4_5, covar_pop(x4, y) AS c4_y, covar_pop(x5, x1) AS c5_1, covar_pop(x5, x2) AS c5_2, covar_pop(x5, x3) AS c5_3, covar_pop(x5, x4) AS c5_4, covar_pop(x5, x5) AS c5_5, covar_pop(x5, y) AS c5_y FROM tr),
ge AS (
  WITH RECURSIVE g(k, a) AS (
    SELECT 1, [
    [CASE WHEN r1 = 0 THEN 1.0 ELSE c1_1 END, CASE WHEN r1 = 0 OR r2 = 0 THEN 0.0 ELSE c1_2 END, CASE WHEN r1 = 0 OR r3 = 0 THEN 0.0 ELSE c1_3 END, CASE WHEN r1 = 0 OR r4 = 0 THEN 0.0 ELSE c1_4 END, CASE WHEN r1 = 0 OR r5 = 0 THEN 0.0 ELSE c1_5 END, CASE WHEN r1 = 0 THEN 0.0 ELSE c1_y END],
    [CASE WHEN r2 = 0 OR r1 = 0 THEN 0.0 ELSE c2_1 END, CASE WHEN r2 = 0 THEN 1.0 ELSE c2_2 END, CASE WHEN r2 = 0 OR r3 = 0 THEN 0.0 ELSE c2_3 END, CASE WHEN r2 = 0 OR r4 = 0 THEN 0.0 ELSE c2_4 END, CASE WHEN r2 = 0 OR r5 = 0 THEN 0.0 ELSE c2_5 END, CASE WHEN r2 = 0 THEN 0.0 ELSE c2_y END],
    [CASE WHEN r3 = 0 OR r1 = 0 THEN 0.0 ELSE c3_1 END, CASE WHEN r3 = 0 OR r2 = 0 THEN 0.0 ELSE c3_2 END, CASE WHEN r3 = 0 THEN 1.0 ELSE c3_3 END, CASE WHEN r3 = 0 OR r4 = 0 THEN 0.0 ELSE c3_4 END, CASE WHEN r3 = 0 OR r5 = 0 THEN 0.0 ELSE c3_5 END, CASE WHEN r3 = 0 THEN 0.0 ELSE c3_y END],
    [CASE WHEN r4 = 0 OR r1 = 0 THEN 0.0 ELSE c4_1 END, CASE WHEN r4 = 0 OR r2 = 0 THEN 0.0 ELSE c4_2 END, CASE WHEN r4 = 0 OR r3 = 0 THEN 0.0 ELSE c4_3 END, CASE WHEN r4 = 0 THEN 1.0 ELSE c4_4 END, CASE WHEN r4 = 0 OR r5 = 0 THEN 0.0 ELSE c4_5 END, CASE WHEN r4 = 0 THEN 0.0 ELSE c4_y END],
    [CASE WHEN r5 = 0 OR r1 = 0 THEN 0.0 ELSE c5_1 END, CASE WHEN r5 = 0 OR r2 = 0 THEN 0.0 ELSE c5_2 END, CASE WHEN r5 = 0 OR r3 = 0 THEN 0.0 ELSE c5_3 END, CASE WHEN r5 = 0 OR r4 = 0 THEN 0.0 ELSE c5_4 END, CASE WHEN r5 = 0 THEN 1.0 ELSE c5_5 END, CASE WHEN r5 = 0 THEN 0.0 ELSE c5_y END]]
    FROM mom
    UNION ALL
    SELECT k + 1,
      list_transform(a, lambda r, i: CASE WHEN i = k THEN list_transform(r, lambda v: v / a[k][k])
                                          ELSE list_transform(r, lambda v, j: v - r[k] / a[k][k] * a[k][j]) END)
    FROM g WHERE k <= 5)
  SELECT list_transform(a, lambda r: r[6]) AS b FROM g WHERE k = 6
),
coef AS (SELECT b, my - (b[1] * m1 + b[2] * m2 + b[3] * m3 + b[4] * m4 + b[5] * m5) AS intercept, n FROM ge, mom)
SELECT unnest(['temperature_c', 'day_of_week', 'month', 'is_weekend', 'total_daily_kwh', 'intercept']) AS term, unnest(list_concat(b, [intercept])) AS coefficient FROM coef
