WITH measured AS (
  SELECT region, CAST(month("timestamp") AS INT) AS month, CAST(solar_generation_kwh AS DECIMAL(18,4)) AS solar,
    solar_generation_kwh > consumption_kwh AS surplus
  FROM readings WHERE fault_flag = 0 AND solar_generation_kwh IS NOT NULL AND consumption_kwh IS NOT NULL),
sums AS (
  SELECT region, month, CAST(sum(solar) AS DOUBLE) AS solar_kwh,
    CAST(coalesce(sum(solar) FILTER (surplus), 0) AS DOUBLE) AS surplus_solar_kwh
  FROM measured GROUP BY region, month)
SELECT *, surplus_solar_kwh / nullif(solar_kwh, 0) AS export_share FROM sums
