-- Bookings, rooms and guests of each hotel and night.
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
nights AS (SELECT *, UNNEST(range(CAST(ci AS TIMESTAMP), CAST(co AS TIMESTAMP), INTERVAL 1 DAY)) AS night FROM stays)
SELECT hotel_id, CAST(night AS DATE) AS night, COUNT(*) AS bookings,
       CAST(SUM(COALESCE(srch_rm_cnt, 0)) AS BIGINT) AS rooms,
       CAST(SUM(COALESCE(srch_adults_cnt, 0) + COALESCE(srch_children_cnt, 0)) AS BIGINT) AS guests
FROM nights GROUP BY ALL
