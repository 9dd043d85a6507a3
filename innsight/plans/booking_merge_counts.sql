-- Rows at each stage of the upsert.
WITH d AS (SELECT * FROM bookings WHERE CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END >= (SELECT MAX(start_time) FROM load_marks WHERE tablename = 'bookings')),
u AS (SELECT * FROM bookings_dw t WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.id = t.id AND d.hotel_id = t.hotel_id))
SELECT (SELECT COUNT(*) FROM d) AS delta_rows, (SELECT COUNT(*) FROM bookings_dw) AS target_rows,
       (SELECT COUNT(*) FROM u) AS unmatched_rows, (SELECT COUNT(*) FROM d) + (SELECT COUNT(*) FROM u) AS merged_rows
