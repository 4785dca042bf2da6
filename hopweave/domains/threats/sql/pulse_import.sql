SELECT pulse_id, name, description, doc ->> 'tlp' AS tlp, (doc ->> 'public')::BIGINT != 0 AS is_public,
       doc ->> 'adversary' AS adversary, TRY_CAST(doc ->> 'created' AS TIMESTAMPTZ) AS created, modified, author_name,
       TRY_CAST(doc ->> 'revision' AS INTEGER) AS revision,
       count(indicator_id) AS indicators, count(*) FILTER (is_active) AS active_indicators
FROM good_pulse_files LEFT JOIN pulse_links USING (pulse_id)
WHERE is_current
GROUP BY ALL
