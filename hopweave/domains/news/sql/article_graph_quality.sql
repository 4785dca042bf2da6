WITH entities AS (
    SELECT DISTINCT entity_key FROM article_entity_mentions
), connected AS (
    SELECT DISTINCT unnest([entity_key, target_key]) AS linked FROM article_fact_edges
)
SELECT 'articles' AS metric, count(*)::DOUBLE AS figure FROM current_articles
UNION ALL SELECT 'entities', count(*) FROM entities
UNION ALL SELECT 'claims', count(*) FROM current_extractions WHERE label = 'CLAIM'
UNION ALL SELECT 'relations', count(*) FROM current_extractions WHERE label != 'CLAIM'
UNION ALL SELECT 'label:' || r.known_label, count(label)
FROM relation_labels r LEFT JOIN current_extractions ON label = r.known_label GROUP BY r.known_label
UNION ALL SELECT 'violations_per_1000',
    1000 * avg((entity_key IS NULL OR known_type IS NULL OR (target_key IS NOT NULL AND known_label IS NULL))::INTEGER)
FROM current_extractions
UNION ALL SELECT 'span_pct', 100 * avg((span_start IS NOT NULL)::INTEGER)
FROM current_extractions WHERE label IS NOT NULL
UNION ALL SELECT 'coverage_pct', 100 * avg(
    (trim(concat(outlet, author, category), E' \t\r\n') != ''
     OR url IN (SELECT url FROM article_entity_mentions))::INTEGER)
FROM current_articles
UNION ALL SELECT 'orphan_pct', 100 * avg((linked IS NULL)::INTEGER)
FROM entities LEFT JOIN connected ON linked = entity_key
