WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
sums AS (
  SELECT meter_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
    CAST(sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS BIGINT)) AS BIGINT) AS u, count(*) AS n
  FROM latest WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL GROUP BY 1, 2),
means AS (
  SELECT meter_id, month, area_type, CAST((2 * u + n) // (2 * n) AS DOUBLE) / 10000 AS avg_consumption_kwh
  FROM sums LEFT JOIN grid_regions ON region_code = split_part(meter_id, '-', 1))
SELECT meter_id, month, area_type, avg_consumption_kwh,
  count(*) OVER same AS group_meters,
  quantile_disc(avg_consumption_kwh, 0.5) OVER same AS group_median_kwh,
  (rank() OVER (same ORDER BY avg_consumption_kwh) - 1) / nullif(count(*) OVER same - 1, 0) AS lower_share
FROM means WINDOW same AS (PARTITION BY month, area_type)
