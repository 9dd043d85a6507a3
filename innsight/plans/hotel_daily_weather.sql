-- Per hotel and day: readings at the best precision, warm ones, and their lowest and highest temperatures.
WITH clean_base AS (
  SELECT id, name, country, city, address,
         CASE WHEN regexp_full_match(TRIM(latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(TRIM(latitude) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(TRIM(longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(TRIM(longitude) AS DOUBLE) END AS longitude
  FROM (SELECT DISTINCT * FROM hotels WHERE NOT (latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA'))) v
  UNION ALL
  SELECT h.id, h.name, h.country, h.city, h.address, g.lat AS latitude, g.lng AS longitude
  FROM hotels h
  LEFT JOIN (SELECT DISTINCT query, lat, lng FROM geocodes WHERE result_no = 0) g
    ON g.query = concat_ws(',', COALESCE(h.name, 'None'), COALESCE(h.address, 'None'), COALESCE(h.city, 'None'), COALESCE(h.country, 'None'))
  WHERE (h.latitude IS NULL OR h.longitude IS NULL OR contains(h.latitude, 'NA') OR contains(h.longitude, 'NA'))
),
clean AS (SELECT id, name, country, city, address, latitude, longitude, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) AS geohash FROM (
    SELECT *, (((gx >> 12) & 1) << 24) | (((gy >> 11) & 1) << 23) | (((gx >> 11) & 1) << 22) | (((gy >> 10) & 1) << 21) | (((gx >> 10) & 1) << 20) | (((gy >> 9) & 1) << 19) | (((gx >> 9) & 1) << 18) | (((gy >> 8) & 1) << 17) | (((gx >> 8) & 1) << 16) | (((gy >> 7) & 1) << 15) | (((gx >> 7) & 1) << 14) | (((gy >> 6) & 1) << 13) | (((gx >> 6) & 1) << 12) | (((gy >> 5) & 1) << 11) | (((gx >> 5) & 1) << 10) | (((gy >> 4) & 1) << 9) | (((gx >> 4) & 1) << 8) | (((gy >> 3) & 1) << 7) | (((gx >> 3) & 1) << 6) | (((gy >> 2) & 1) << 5) | (((gx >> 2) & 1) << 4) | (((gy >> 1) & 1) << 3) | (((gx >> 1) & 1) << 2) | (((gy >> 0) & 1) << 1) | (((gx >> 0) & 1) << 0) AS gcode FROM (
      SELECT *, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(latitude AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(longitude AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(latitude AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(longitude AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(longitude AS FLOAT) AS DOUBLE) END) * 8192.0 / 360.0) + 4096, 0), 8191) AS BIGINT) AS gx, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(latitude AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(longitude AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(latitude AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(longitude AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(latitude AS FLOAT) AS DOUBLE) END) * 4096.0 / 180.0) + 2048, 0), 4095) AS BIGINT) AS gy FROM clean_base) g1) g2),
readings AS (SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) AS geohash_weather FROM (
    SELECT *, (((gx >> 12) & 1) << 24) | (((gy >> 11) & 1) << 23) | (((gx >> 11) & 1) << 22) | (((gy >> 10) & 1) << 21) | (((gx >> 10) & 1) << 20) | (((gy >> 9) & 1) << 19) | (((gx >> 9) & 1) << 18) | (((gy >> 8) & 1) << 17) | (((gx >> 8) & 1) << 16) | (((gy >> 7) & 1) << 15) | (((gx >> 7) & 1) << 14) | (((gy >> 6) & 1) << 13) | (((gx >> 6) & 1) << 12) | (((gy >> 5) & 1) << 11) | (((gx >> 5) & 1) << 10) | (((gy >> 4) & 1) << 9) | (((gx >> 4) & 1) << 8) | (((gy >> 3) & 1) << 7) | (((gx >> 3) & 1) << 6) | (((gy >> 2) & 1) << 5) | (((gx >> 2) & 1) << 4) | (((gy >> 1) & 1) << 3) | (((gx >> 1) & 1) << 2) | (((gy >> 0) & 1) << 1) | (((gx >> 0) & 1) << 0) AS gcode FROM (
      SELECT *, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(lat AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(lng AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(lat AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(lng AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(lng AS FLOAT) AS DOUBLE) END) * 8192.0 / 360.0) + 4096, 0), 8191) AS BIGINT) AS gx, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(lat AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(lng AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(lat AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(lng AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(lat AS FLOAT) AS DOUBLE) END) * 4096.0 / 180.0) + 2048, 0), 4095) AS BIGINT) AS gy FROM weather) g1) g2),
pairs AS (
  SELECT h.*, w.*,
         CASE WHEN h.geohash = w.geohash_weather THEN 5
              WHEN substr(h.geohash, 1, 4) = substr(w.geohash_weather, 1, 4) THEN 4
              WHEN substr(h.geohash, 1, 3) = substr(w.geohash_weather, 1, 3) THEN 3 END AS precision
  FROM (SELECT DISTINCT id, geohash FROM clean) h JOIN readings w
    ON h.geohash = w.geohash_weather
    OR substr(h.geohash, 1, 4) = substr(w.geohash_weather, 1, 4)
    OR substr(h.geohash, 1, 3) = substr(w.geohash_weather, 1, 3)
)
SELECT id, geohash, wthr_date, precision, COUNT(*) AS readings, COUNT(*) FILTER (WHERE avg_tmpr_c > 0.0) AS warm_readings,
       MIN(avg_tmpr_c) AS min_tmpr_c, MAX(avg_tmpr_c) AS max_tmpr_c, MIN(avg_tmpr_f) AS min_tmpr_f, MAX(avg_tmpr_f) AS max_tmpr_f
FROM (SELECT *, MAX(precision) OVER (PARTITION BY id, geohash) AS best FROM pairs) p
WHERE precision = best GROUP BY id, geohash, wthr_date, precision
