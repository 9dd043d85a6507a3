-- Bookings saved before the mark yet absent from the warehouse.
SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id FROM bookings b
WHERE CASE WHEN regexp_full_match(b.date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(b.date_time, '%Y-%m-%d %H:%M:%S') END < (SELECT MAX(start_time) FROM load_marks WHERE tablename = 'bookings')
  AND NOT EXISTS (SELECT 1 FROM bookings_dw t WHERE t.id = b.id AND t.hotel_id = b.hotel_id)
