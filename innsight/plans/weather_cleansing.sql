-- One usable reading per station and day.
WITH usable AS (
  SELECT DISTINCT lng, lat, wthr_date, COALESCE(avg_tmpr_c, ROUND((avg_tmpr_f - 32) / 1.8, 1)) AS c,
         CASE WHEN regexp_full_match(wthr_date, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(wthr_date, '%Y-%m-%d') AS DATE) END AS d
  FROM weather WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)
SELECT lng, lat, AVG(c) * 1.8 + 32 AS avg_tmpr_f, AVG(c) AS avg_tmpr_c, wthr_date,
       CAST(YEAR(d) AS INTEGER) AS year, CAST(MONTH(d) AS INTEGER) AS month, CAST(DAY(d) AS INTEGER) AS day
FROM usable WHERE d IS NOT NULL AND c BETWEEN -90 AND 60
GROUP BY lng, lat, wthr_date, d
