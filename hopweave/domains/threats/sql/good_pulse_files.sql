-- The pulse files that have all required fields; `is_current` marks the last of each pulse.
SELECT file_id, doc, doc ->> 'id' AS pulse_id, doc ->> 'name' AS name, doc ->> 'description' AS description,
       doc ->> 'author_name' AS author_name, TRY_CAST(doc ->> 'modified' AS TIMESTAMPTZ) AS modified,
       file_id = max(file_id) OVER (PARTITION BY pulse_id) AS is_current
FROM readable_downloads
WHERE kind = 'pulse' AND pulse_id IS NOT NULL AND name IS NOT NULL AND regexp_full_match(doc ->> 'public', '-?\d+')
  AND len([entry FOR entry IN json_extract(doc, '$.indicators[*]')
           IF NOT coalesce(regexp_full_match(entry ->> 'id', '-?\d+'), false)
              OR (entry ->> 'indicator') IS NULL OR (entry ->> 'type') IS NULL]) = 0
