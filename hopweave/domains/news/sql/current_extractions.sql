-- One row per extraction of the current articles.
WITH notes AS (
    SELECT url, body, generate_subscripts(extractions, 1) AS extraction_no, unnest(extractions, recursive := true)
    FROM current_articles
)
SELECT url, extraction_no, known_label,
       nullif(trim(entity, E' \t\r\n'), '') AS entity_name, nullif(trim(target, E' \t\r\n'), '') AS target_name,
       lower(entity_name) AS entity_key, lower(target_name) AS target_key,
       CASE WHEN entity_type IN ('Organization', 'Person', 'Product', 'Event', 'Location', 'Work', 'Other')
            THEN entity_type END AS known_type,
       CASE WHEN entity_key IS NULL THEN NULL WHEN target_key IS NOT NULL THEN coalesce(known_label, 'RELATED_TO')
            WHEN fact != '' THEN 'CLAIM' END AS label,
       nullif(fact, '') AS fact, (nullif(instr(body, nullif(notes.fact, '')), 0) - 1)::INTEGER AS span_start
FROM notes LEFT JOIN relation_labels ON known_label = upper(trim(relation, E' \t\r\n'))
