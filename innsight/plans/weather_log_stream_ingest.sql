-- The log read as a stream: every message decoded and geohashed.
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
SELECT * FROM (SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) AS geohash_weather FROM (
    SELECT *, (((gx >> 12) & 1) << 24) | (((gy >> 11) & 1) << 23) | (((gx >> 11) & 1) << 22) | (((gy >> 10) & 1) << 21) | (((gx >> 10) & 1) << 20) | (((gy >> 9) & 1) << 19) | (((gx >> 9) & 1) << 18) | (((gy >> 8) & 1) << 17) | (((gx >> 8) & 1) << 16) | (((gy >> 7) & 1) << 15) | (((gx >> 7) & 1) << 14) | (((gy >> 6) & 1) << 13) | (((gx >> 6) & 1) << 12) | (((gy >> 5) & 1) << 11) | (((gx >> 5) & 1) << 10) | (((gy >> 4) & 1) << 9) | (((gx >> 4) & 1) << 8) | (((gy >> 3) & 1) << 7) | (((gx >> 3) & 1) << 6) | (((gy >> 2) & 1) << 5) | (((gx >> 2) & 1) << 4) | (((gy >> 1) & 1) << 3) | (((gx >> 1) & 1) << 2) | (((gy >> 0) & 1) << 1) | (((gx >> 0) & 1) << 0) AS gcode FROM (
      SELECT *, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(lat AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(lng AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(lat AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(lng AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(lng AS FLOAT) AS DOUBLE) END) * 8192.0 / 360.0) + 4096, 0), 8191) AS BIGINT) AS gx, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(lat AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(lng AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(lat AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(lng AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(lat AS FLOAT) AS DOUBLE) END) * 4096.0 / 180.0) + 2048, 0), 4095) AS BIGINT) AS gy FROM (SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM decoded)) g1) g2)
