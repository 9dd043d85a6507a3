-- Booking keys carried by more than one row, with row and distinct-row counts.
SELECT id, hotel_id, COUNT(*) AS rows,
       COUNT(DISTINCT (id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id)) AS distinct_rows
FROM bookings GROUP BY id, hotel_id HAVING COUNT(*) > 1
