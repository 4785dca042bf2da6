-- Fact ids only have to be unique and stable, so they are left out.
SELECT DISTINCT url, entity_key, label, target_key, fact, span_start, (span_start + length(fact))::INTEGER AS span_end
FROM current_extractions
WHERE label IS NOT NULL
