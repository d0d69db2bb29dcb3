WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY updated_at DESC) AS rn FROM meters)
  WHERE rn = 1)
SELECT meter_id, installed_on, updated_at FROM cur
WHERE meter_id NOT IN (SELECT DISTINCT meter_id FROM readings WHERE meter_id IS NOT NULL)
