-- Each leg between two known locations, once.
SELECT DISTINCT * FROM logistics_distances
WHERE from_location_id IN (SELECT location_id FROM logistics_locations)
  AND to_location_id IN (SELECT location_id FROM logistics_locations)
