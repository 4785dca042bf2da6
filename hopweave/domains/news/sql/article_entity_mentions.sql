WITH sightings AS (
    SELECT url, extraction_no, unnest([1, 2]) AS side, unnest([entity_name, target_name]) AS name
    FROM current_extractions
    WHERE entity_key IS NOT NULL
), commonest AS (
    SELECT url, entity_key, coalesce(known_type, 'Other') AS entity_type
    FROM current_extractions
    GROUP BY url, entity_key, entity_type
    QUALIFY row_number() OVER (PARTITION BY url, entity_key ORDER BY count(*) DESC, entity_type) = 1
)
SELECT s.url, lower(name) AS entity_key, first(name ORDER BY extraction_no, side) AS entity_name,
       coalesce(min(entity_type), 'Other') AS entity_type, count(DISTINCT extraction_no)::INTEGER AS mentions
FROM sightings s LEFT JOIN commonest c ON c.url = s.url AND c.entity_key = lower(name)
WHERE name IS NOT NULL
GROUP BY s.url, lower(name)
