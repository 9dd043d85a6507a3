-- Keys whose distinct rows differ between the export and the loaded warehouse.
WITH loaded AS (
SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id FROM (SELECT * FROM bookings WHERE CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END >= (SELECT MAX(start_time) FROM load_marks WHERE tablename = 'bookings')) d
UNION ALL
SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id FROM bookings_dw t
WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM bookings WHERE CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END >= (SELECT MAX(start_time) FROM load_marks WHERE tablename = 'bookings')) d WHERE d.id = t.id AND d.hotel_id = t.hotel_id)
),
source_rows AS (SELECT DISTINCT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id FROM bookings),
target_rows AS (SELECT DISTINCT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id FROM loaded),
sides AS (
  SELECT id, hotel_id, 1 AS e, 0 AS w, 0 AS same FROM source_rows
  UNION ALL SELECT id, hotel_id, 0, 1, 0 FROM target_rows
  UNION ALL SELECT id, hotel_id, 0, 0, 1 FROM (SELECT * FROM source_rows INTERSECT SELECT * FROM target_rows) b
)
SELECT id, hotel_id, CASE WHEN SUM(w) = 0 THEN 'missing' WHEN SUM(e) = 0 THEN 'deleted' ELSE 'different' END AS status,
       CAST(SUM(e) AS BIGINT) AS export_rows, CAST(SUM(w) AS BIGINT) AS warehouse_rows
FROM sides GROUP BY id, hotel_id HAVING SUM(same) <> SUM(e) OR SUM(same) <> SUM(w)
