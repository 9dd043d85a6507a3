-- Hotel rows whose coordinates are missing or marked NA.
SELECT id, name, country, city, address, latitude, longitude FROM hotels WHERE (latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA'))
