-- Control table after seeding sources without a mark.
SELECT tablename, start_time FROM load_marks
UNION ALL
SELECT n, TIMESTAMP '1900-01-01 00:00:00'
FROM (VALUES ('bookings'), ('hotels'), ('weather_log'), ('weather')) s(n)
WHERE n NOT IN (SELECT tablename FROM load_marks)
