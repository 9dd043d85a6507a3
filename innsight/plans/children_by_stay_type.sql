-- Valid bookings by stay type and children flag.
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
valid AS (SELECT * FROM idle WHERE idle_days BETWEEN 2 AND 30)
SELECT CASE WHEN d IS NULL OR d <= 0 OR d >= 30 THEN 'Erroneous data' WHEN d = 1 THEN 'Short Stay' WHEN d BETWEEN 2 AND 7 THEN 'Standard Stay' WHEN d BETWEEN 8 AND 14 THEN 'Standard Extended Stay' ELSE 'Long Stay' END AS stay_type, CASE WHEN srch_children_cnt > 0 THEN 'Yes' ELSE 'No' END AS with_children, COUNT(*) AS bookings
FROM (SELECT *, CAST(DATE_DIFF('day', CASE WHEN regexp_full_match(TRIM(srch_ci), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_ci), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(TRIM(srch_co), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_co), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS d FROM valid) v GROUP BY 1, 2
