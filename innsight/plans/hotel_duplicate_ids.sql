-- Hotel ids carried by more than one row, with row, distinct-row and coordinate-version counts.
SELECT id, COUNT(*) AS rows, COUNT(DISTINCT (id, name, country, city, address, latitude, longitude)) AS distinct_rows,
       COUNT(DISTINCT (latitude, longitude)) AS coordinate_versions
FROM hotels GROUP BY id HAVING COUNT(*) > 1
