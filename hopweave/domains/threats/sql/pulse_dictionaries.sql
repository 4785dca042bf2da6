-- Entry ids depend on the order of the imports, so they are left out.
WITH lists AS (
    SELECT pulse_id, doc, unnest(['tags', 'targeted_countries', 'malware_families', 'attack_ids', 'references',
                                  'industries', 'groups']) AS dictionary
    FROM good_pulse_files
), links AS (
    SELECT DISTINCT pulse_id, dictionary,
           CASE WHEN dictionary = 'groups' THEN TRY_CAST(listed AS BIGINT)::VARCHAR ELSE listed END AS entry
    FROM (SELECT pulse_id, dictionary, unnest(json_extract(doc, dictionary) ->> '$[*]') AS listed FROM lists)
)
SELECT *, count(*) OVER (PARTITION BY dictionary, entry) AS pulses FROM links WHERE entry IS NOT NULL
