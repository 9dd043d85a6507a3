-- Stored weather plus each new reading of the log since its mark, messages that cannot be decoded cleanly left out.
WITH texts AS (
  SELECT *, TRY(decode(body)) AS t FROM weather_log
),
objects AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END AS j
  FROM texts
),
decoded AS (
  SELECT seq_no, partition_id, enqueued_time, body,
         CASE WHEN json_type(j, '$.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lng') AS DOUBLE) END AS lng,
         CASE WHEN json_type(j, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN json_type(j, '$.avg_tmpr_f') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.avg_tmpr_f') AS DOUBLE) END AS avg_tmpr_f,
         CASE WHEN json_type(j, '$.avg_tmpr_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.avg_tmpr_c') AS DOUBLE) END AS avg_tmpr_c,
         CASE WHEN json_type(j, '$.wthr_date') = 'VARCHAR' THEN json_extract_string(j, '$.wthr_date') END AS wthr_date,
         CASE WHEN json_type(j, '$.year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.year') AS INTEGER) END AS year,
         CASE WHEN json_type(j, '$.month') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.month') AS INTEGER) END AS month,
         CASE WHEN json_type(j, '$.day') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.day') AS INTEGER) END AS day
  FROM objects
),
taken AS (
  SELECT d.* FROM decoded d JOIN objects o USING (seq_no)
  WHERE d.enqueued_time >= COALESCE((SELECT MAX(start_time) FROM load_marks WHERE tablename = 'weather_log'), TIMESTAMP '0001-01-01')
    AND NOT (o.j IS NULL
   OR (json_type(o.j, '$.lng') IS NOT NULL AND json_type(o.j, '$.lng') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')) OR (json_type(o.j, '$.lat') IS NOT NULL AND json_type(o.j, '$.lat') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')) OR (json_type(o.j, '$.avg_tmpr_f') IS NOT NULL AND json_type(o.j, '$.avg_tmpr_f') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')) OR (json_type(o.j, '$.avg_tmpr_c') IS NOT NULL AND json_type(o.j, '$.avg_tmpr_c') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')) OR (json_type(o.j, '$.year') IS NOT NULL AND json_type(o.j, '$.year') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) OR (json_type(o.j, '$.month') IS NOT NULL AND json_type(o.j, '$.month') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) OR (json_type(o.j, '$.day') IS NOT NULL AND json_type(o.j, '$.day') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) OR (json_type(o.j, '$.wthr_date') IS NOT NULL AND json_type(o.j, '$.wthr_date') NOT IN ('NULL', 'VARCHAR')))
)
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM weather
UNION ALL
SELECT * FROM (
  SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM taken
  WHERE COALESCE(CAST(lng AS VARCHAR), CAST(lat AS VARCHAR), CAST(avg_tmpr_f AS VARCHAR), CAST(avg_tmpr_c AS VARCHAR), wthr_date, CAST(year AS VARCHAR), CAST(month AS VARCHAR), CAST(day AS VARCHAR)) IS NOT NULL
  EXCEPT
  SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM weather
) new
