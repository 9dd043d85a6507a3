-- Every raw hotel row with parsed coordinates and geohash.
SELECT id, latitude, longitude, geohash FROM (SELECT id, latitude, longitude, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((gcode >> 0) & 31) + 1 AS INTEGER), 1) AS geohash FROM (
    SELECT *, (((gx >> 12) & 1) << 24) | (((gy >> 11) & 1) << 23) | (((gx >> 11) & 1) << 22) | (((gy >> 10) & 1) << 21) | (((gx >> 10) & 1) << 20) | (((gy >> 9) & 1) << 19) | (((gx >> 9) & 1) << 18) | (((gy >> 8) & 1) << 17) | (((gx >> 8) & 1) << 16) | (((gy >> 7) & 1) << 15) | (((gx >> 7) & 1) << 14) | (((gy >> 6) & 1) << 13) | (((gx >> 6) & 1) << 12) | (((gy >> 5) & 1) << 11) | (((gx >> 5) & 1) << 10) | (((gy >> 4) & 1) << 9) | (((gx >> 4) & 1) << 8) | (((gy >> 3) & 1) << 7) | (((gx >> 3) & 1) << 6) | (((gy >> 2) & 1) << 5) | (((gx >> 2) & 1) << 4) | (((gy >> 1) & 1) << 3) | (((gx >> 1) & 1) << 2) | (((gy >> 0) & 1) << 1) | (((gx >> 0) & 1) << 0) AS gcode FROM (
      SELECT *, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(latitude AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(longitude AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(latitude AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(longitude AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(longitude AS FLOAT) AS DOUBLE) END) * 8192.0 / 360.0) + 4096, 0), 8191) AS BIGINT) AS gx, CAST(LEAST(GREATEST(FLOOR((CASE WHEN (CAST(CAST(latitude AS FLOAT) AS DOUBLE) IS NULL OR CAST(CAST(longitude AS FLOAT) AS DOUBLE) IS NULL OR isnan(CAST(CAST(latitude AS FLOAT) AS DOUBLE)) OR isnan(CAST(CAST(longitude AS FLOAT) AS DOUBLE))) THEN 0.0 ELSE CAST(CAST(latitude AS FLOAT) AS DOUBLE) END) * 4096.0 / 180.0) + 2048, 0), 4095) AS BIGINT) AS gy FROM (SELECT id, CASE WHEN regexp_full_match(TRIM(latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(TRIM(latitude) AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(TRIM(longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(TRIM(longitude) AS DOUBLE) END AS longitude FROM hotels)) g1) g2)
