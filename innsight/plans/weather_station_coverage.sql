-- Per station: date span, days with readings, missing days and repeated readings.
SELECT lng, lat, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(DISTINCT d) AS days_with_readings,
       CAST(DATE_DIFF('day', MIN(d), MAX(d)) + 1 - COUNT(DISTINCT d) AS INTEGER) AS days_missing,
       COUNT(*) - COUNT(DISTINCT d) AS repeated_readings
FROM (SELECT lng, lat, CASE WHEN regexp_full_match(TRIM(wthr_date), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(wthr_date), '%Y-%m-%d') AS DATE) END AS d FROM weather) w
WHERE d IS NOT NULL GROUP BY lng, lat
