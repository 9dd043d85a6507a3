-- Every version of each booking with the period in which it held.
WITH versions AS (
  SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END AS valid_from
  FROM (SELECT * FROM bookings UNION SELECT * FROM bookings_dw) b
)
SELECT *, MIN(valid_from) OVER (PARTITION BY id, hotel_id ORDER BY valid_from
                                RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
FROM versions WHERE valid_from IS NOT NULL
