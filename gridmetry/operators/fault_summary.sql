SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE fault_flag = 1) AS faulty_rows,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE fault_flag = 1) AS DOUBLE) / count(*) END AS fault_rate
FROM readings
