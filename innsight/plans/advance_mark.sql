-- Control table with the new bookings mark appended.
SELECT tablename, start_time FROM load_marks
UNION ALL
SELECT 'bookings', COALESCE(GREATEST((SELECT MAX(CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END) FROM (SELECT * FROM bookings WHERE CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END >= (SELECT MAX(start_time) FROM load_marks WHERE tablename = 'bookings')) d), (SELECT MAX(start_time) FROM load_marks WHERE tablename = 'bookings')), (SELECT MAX(start_time) FROM load_marks WHERE tablename = 'bookings'))
