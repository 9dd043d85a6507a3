-- Stay type from the as-written OR-joined conditions (2 to 29 days all Standard Stay).
SELECT id, hotel_id, d AS stay_duration, CASE WHEN d IS NULL OR d <= 0 OR d >= 30 THEN 'Erroneous data' WHEN d = 1 THEN 'Short Stay' ELSE 'Standard Stay' END AS stay_type
FROM (SELECT *, CAST(DATE_DIFF('day', CASE WHEN regexp_full_match(TRIM(srch_ci), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_ci), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(TRIM(srch_co), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(TRIM(srch_co), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS d FROM bookings) b
