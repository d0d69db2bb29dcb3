SELECT meter_id, count(*) AS rows, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM readings WHERE meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL)
GROUP BY meter_id
