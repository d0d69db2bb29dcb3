SELECT CAST(row_number() OVER (ORDER BY faulty_rows DESC, meter_id) AS INTEGER) AS rank,
  meter_id, faulty_rows
FROM (SELECT meter_id, count(*) AS faulty_rows FROM readings WHERE fault_flag = 1 GROUP BY meter_id)
ORDER BY faulty_rows DESC, meter_id
LIMIT 10
