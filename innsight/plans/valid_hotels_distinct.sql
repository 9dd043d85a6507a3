-- Hotel rows with usable coordinate text, each distinct row once.
SELECT DISTINCT id, name, country, city, address, latitude, longitude FROM hotels WHERE NOT (latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA'))
