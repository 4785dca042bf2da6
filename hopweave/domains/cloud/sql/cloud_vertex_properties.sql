SELECT element_id, entry.key AS property, label, entry.value AS property_value
FROM (SELECT *, unnest(map_entries(properties)) AS entry FROM cloud_vertices)
WHERE entry.value IS NOT NULL
