-- Valid bookings per hotel city.
WITH idle AS (
  SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id,
         CAST(COALESCE(DATE_DIFF('day', LAG(ci) OVER w, ci), 0) AS INTEGER) AS idle_days
  FROM (SELECT *, CASE WHEN regexp_full_match(TRIM(srch_ci), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_ci), '%Y-%m-%d') AS DATE) END AS ci FROM bookings) b
  WINDOW w AS (
    PARTITION BY hotel_id
    ORDER BY ci ASC NULLS FIRST, id, date_time ASC NULLS FIRST,
             site_name ASC NULLS FIRST, posa_continent ASC NULLS FIRST,
             user_location_country ASC NULLS FIRST, user_location_region ASC NULLS FIRST,
             user_location_city ASC NULLS FIRST, orig_destination_distance ASC NULLS FIRST,
             user_id ASC NULLS FIRST, is_mobile ASC NULLS FIRST, is_package ASC NULLS FIRST,
             channel ASC NULLS FIRST, srch_co ASC NULLS FIRST, srch_adults_cnt ASC NULLS FIRST,
             srch_children_cnt ASC NULLS FIRST, srch_rm_cnt ASC NULLS FIRST,
             srch_destination_id ASC NULLS FIRST, srch_destination_type_id ASC NULLS FIRST,
             srch_ci ASC NULLS FIRST)
),
valid AS (SELECT * FROM idle WHERE idle_days BETWEEN 2 AND 30),
clean_base AS (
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
      SELECT *, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(latitude AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(longitude AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(latitude AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(longitude AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(longitude AS FLOAT) AS DOUBLE) END) * 8192.0 / 360.0) + 4096, 0), 8191) AS BIGINT) AS gx, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(latitude AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(longitude AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(latitude AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(longitude AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(latitude AS FLOAT) AS DOUBLE) END) * 4096.0 / 180.0) + 2048, 0), 4095) AS BIGINT) AS gy FROM clean_base) g1) g2)
SELECT h.city, COUNT(*) AS count FROM valid v LEFT JOIN clean h ON v.hotel_id = h.id GROUP BY h.city
