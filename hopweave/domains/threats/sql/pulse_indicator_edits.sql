-- Applies the edits of each indicator one after the other.
WITH RECURSIVE listed AS (
    SELECT subject AS pulse_id, file_id, fetched_at, unnest(doc -> '$.indicators[*]') AS entry,
           generate_subscripts(json_extract(doc, '$.indicators[*]'), 1) AS entry_no
    FROM readable_downloads
    WHERE kind = 'edit' AND subject IN (SELECT p.pulse_id FROM good_pulse_files p)
), changes AS (
    SELECT pulse_id, entry ->> 'indicator' AS indicator, entry ->> 'type' AS type, entry ->> 'title' AS title,
           TRY_CAST(entry ->> 'expiration' AS TIMESTAMPTZ) AS expiration,
           TRY_CAST(entry ->> 'is_active' AS BIGINT) != 0 AS is_active, fetched_at,
           row_number() OVER (PARTITION BY pulse_id, indicator ORDER BY file_id, entry_no) AS step
    FROM listed
    WHERE indicator IS NOT NULL
), original AS (
    SELECT pulse_id, indicator, type, title, expiration, is_active FROM pulse_entries WHERE is_current
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY pulse_id, indicator)
), unedited AS (
    SELECT * FROM original
    UNION
    SELECT pulse_id, indicator, NULL, '', NULL, true FROM changes ANTI JOIN original USING (pulse_id, indicator)
), states AS (
    SELECT *, 0::BIGINT AS edits FROM unedited
    UNION ALL
    SELECT s.pulse_id, s.indicator, coalesce(c.type, s.type), coalesce(c.title, s.title),
           coalesce(c.expiration, s.expiration),
           CASE WHEN c.is_active IS NOT NULL THEN c.is_active WHEN c.expiration > fetched_at THEN true
                ELSE s.is_active END,
           step
    FROM states s JOIN changes c ON c.pulse_id = s.pulse_id AND c.indicator = s.indicator AND step = edits + 1
)
SELECT * FROM states QUALIFY edits = max(edits) OVER (PARTITION BY pulse_id, indicator)
