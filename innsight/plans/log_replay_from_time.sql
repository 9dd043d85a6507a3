-- Messages enqueued from 2017-10-01 on, decoded.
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
)
SELECT seq_no, enqueued_time, lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM decoded WHERE enqueued_time >= TIMESTAMP '2017-10-01 00:00:00'
