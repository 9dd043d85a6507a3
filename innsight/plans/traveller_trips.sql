-- Overlapping or back-to-back stays of a traveller, joined into trips.
WITH latest AS (
  SELECT * FROM bookings
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, hotel_id ORDER BY
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END DESC NULLS LAST,
    site_name DESC NULLS LAST, posa_continent DESC NULLS LAST, user_location_country DESC NULLS LAST,
    user_location_region DESC NULLS LAST, user_location_city DESC NULLS LAST, orig_destination_distance DESC NULLS LAST,
    user_id DESC NULLS LAST, is_mobile DESC NULLS LAST, is_package DESC NULLS LAST, channel DESC NULLS LAST,
    srch_ci DESC NULLS LAST, srch_co DESC NULLS LAST, srch_adults_cnt DESC NULLS LAST, srch_children_cnt DESC NULLS LAST,
    srch_rm_cnt DESC NULLS LAST, srch_destination_id DESC NULLS LAST, srch_destination_type_id DESC NULLS LAST) = 1
),
stays AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(TRIM(srch_ci), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_ci), '%Y-%m-%d') AS DATE) END AS ci,
           CASE WHEN regexp_full_match(TRIM(srch_co), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_co), '%Y-%m-%d') AS DATE) END AS co
    FROM latest) d
  WHERE co - ci BETWEEN 1 AND 29
),
marked AS (
  SELECT *, CASE WHEN ci <= MAX(co) OVER (PARTITION BY user_id ORDER BY ci, co, id, hotel_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS starts
  FROM stays WHERE user_id IS NOT NULL
),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY ci, co, id, hotel_id ROWS UNBOUNDED PRECEDING) AS trip FROM marked)
SELECT user_id, MIN(ci) AS trip_start, MAX(co) AS trip_end, COUNT(*) AS stays, COUNT(DISTINCT hotel_id) AS hotels,
       CAST(MAX(co) - MIN(ci) AS INTEGER) AS nights
FROM numbered GROUP BY user_id, trip
