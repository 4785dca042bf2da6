-- The indicator entries of all good pulse files.
SELECT file_id, pulse_id, is_current, entry_no, (entry ->> 'id')::BIGINT AS indicator_id,
       entry ->> 'indicator' AS indicator, entry ->> 'type' AS type, entry ->> 'title' AS title,
       TRY_CAST(entry ->> 'expiration' AS TIMESTAMPTZ) AS expiration,
       coalesce(TRY_CAST(entry ->> 'is_active' AS BIGINT) != 0, false) AS is_active
FROM (
    SELECT file_id, pulse_id, is_current, unnest(doc -> '$.indicators[*]') AS entry,
           generate_subscripts(json_extract(doc, '$.indicators[*]'), 1)::INTEGER AS entry_no
    FROM good_pulse_files
)
