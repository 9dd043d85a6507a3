-- Bookings whose time or stay dates are present but unreadable.
SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id FROM bookings
WHERE (date_time IS NOT NULL AND (CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END) IS NULL)
   OR (srch_ci IS NOT NULL AND (CASE WHEN regexp_full_match(TRIM(srch_ci), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_ci), '%Y-%m-%d') AS DATE) END) IS NULL)
   OR (srch_co IS NOT NULL AND (CASE WHEN regexp_full_match(TRIM(srch_co), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_co), '%Y-%m-%d') AS DATE) END) IS NULL)
