-- The 20,000 bookings first in id, hotel_id, time and column order.
SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id FROM bookings
ORDER BY id, hotel_id, date_time ASC NULLS FIRST, site_name ASC NULLS FIRST, posa_continent ASC NULLS FIRST, user_location_country ASC NULLS FIRST, user_location_region ASC NULLS FIRST, user_location_city ASC NULLS FIRST, orig_destination_distance ASC NULLS FIRST, user_id ASC NULLS FIRST, is_mobile ASC NULLS FIRST, is_package ASC NULLS FIRST, channel ASC NULLS FIRST, srch_ci ASC NULLS FIRST, srch_co ASC NULLS FIRST, srch_adults_cnt ASC NULLS FIRST, srch_children_cnt ASC NULLS FIRST, srch_rm_cnt ASC NULLS FIRST, srch_destination_id ASC NULLS FIRST, srch_destination_type_id ASC NULLS FIRST
LIMIT 20000
