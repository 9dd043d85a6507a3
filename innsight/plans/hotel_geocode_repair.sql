-- Invalid hotel rows with coordinates replaced by the first geocoder result.
SELECT h.id, h.name, h.country, h.city, h.address, g.lat AS latitude, g.lng AS longitude
FROM hotels h
LEFT JOIN (SELECT DISTINCT query, lat, lng FROM geocodes WHERE result_no = 0) g
  ON g.query = concat_ws(',', COALESCE(h.name, 'None'), COALESCE(h.address, 'None'), COALESCE(h.city, 'None'), COALESCE(h.country, 'None'))
WHERE (h.latitude IS NULL OR h.longitude IS NULL OR contains(h.latitude, 'NA') OR contains(h.longitude, 'NA'))
