-- Readings of January 2017 by the year and month columns.
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM weather WHERE year = 2017 AND month = 1
