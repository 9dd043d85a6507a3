-- Distinct query texts of invalid hotels with the geocoder's first result.
SELECT q.query, g.lat, g.lng
FROM (SELECT DISTINCT concat_ws(',', COALESCE(name, 'None'), COALESCE(address, 'None'), COALESCE(city, 'None'), COALESCE(country, 'None')) AS query FROM hotels WHERE (latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA'))) q
LEFT JOIN (SELECT DISTINCT query, lat, lng FROM geocodes WHERE result_no = 0) g ON g.query = q.query
