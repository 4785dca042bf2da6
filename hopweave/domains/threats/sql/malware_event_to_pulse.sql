WITH documents AS (
    SELECT file_id, subject, doc ->> '$.Event.info' AS name, doc -> '$.Event.Attribute[*]' AS items,
           doc ->> '$.Event.Tag[*].name' AS tags
    FROM readable_downloads
    WHERE kind = 'malware_event' AND json_type(doc, '$.Event') = 'OBJECT'
), indicators AS (
    SELECT file_id, attribute_no, item ->> 'value' AS indicator,
           MAP {'md5': 'FileHash-MD5', 'sha1': 'FileHash-SHA1', 'sha256': 'FileHash-SHA256', 'hostname': 'hostname',
                'domain': 'domain', 'ip-src': 'IPv4', 'ip-dst': 'IPv4',
                'whois-registrant-email': 'email'}[item ->> 'type'] AS type,
           coalesce(item ->> 'category', '') AS title, coalesce(item ->> 'comment', '') AS description
    FROM (SELECT file_id, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS attribute_no FROM documents)
    WHERE (item ->> 'to_ids') = 'true' AND type IS NOT NULL
)
SELECT file_id, coalesce(attribute_no, 0) AS attribute_no, indicator, type, title, description, name,
       coalesce(regexp_extract([t FOR t IN tags IF 'tlp:' IN t][-1], '(?s)tlp:(.*)', 1), 'white') AS tlp,
       translate(regexp_extract([t FOR t IN tags IF 'threat-actor=' IN t][-1], '(?s)threat-actor=(.*)', 1), '"\', '')
           AS adversary,
       [subject] || [a ->> 'value' FOR a IN items IF (a ->> 'type') = 'link'] AS reference_urls
FROM documents LEFT JOIN indicators USING (file_id)
