SELECT meter_id, count(*) AS rows,
  count(*) FILTER (WHERE fault_flag = 1) AS faulty_rows,
  CAST(count(*) FILTER (WHERE fault_flag = 1) AS DOUBLE) / count(*) AS fault_rate
FROM readings GROUP BY meter_id
