WITH latest AS (
    SELECT subject, doc, doc ->> 'type' AS type, doc -> '$.url_list[0]' AS scan, doc ->> '$.rules[0].name' AS rule_name
    FROM readable_downloads
    WHERE kind = 'detail' AND subject IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY subject)
), raised AS (
    SELECT *, CASE
        WHEN type IN ('IPv4', 'hostname', 'domain') AND len(doc -> '$.validation[*]') = 0
            THEN ['In pulse: ' || name FOR name IN (doc ->> '$.pulse_info.pulses[*].name')]
        WHEN type = 'URL'
            THEN [CASE WHEN (scan ->> '$.safebrowsing.response_code') IS NOT NULL
                       THEN 'google_safebrowsing: malicious' END]
                 || [engine || ': ' || nullif(scan ->> ('$.matches.' || engine), '') FOR engine IN ['clamav', 'avast']]
        WHEN type = 'file'
            THEN [engine || ': ' || nullif(doc ->> ('$.plugins.' || engine || '.detection'), '')
                  FOR engine IN ['avg', 'clamav', 'avast', 'microsoft', 'symantec', 'kaspersky']]
                 || [CASE WHEN rule_name ILIKE '%trojan%' THEN 'suricata: ' || rule_name END]
        ELSE [] END AS candidates
    FROM latest
)
SELECT subject AS indicator,
       CASE WHEN type IS DISTINCT FROM 'file' THEN type WHEN length(subject) = 64 THEN 'FileHash-SHA256'
            WHEN length(subject) = 40 THEN 'FileHash-SHA1' ELSE 'FileHash-MD5' END AS indicator_type,
       [alert FOR alert IN candidates IF alert IS NOT NULL] AS alerts, len(alerts) > 0 AS is_malicious
FROM raised
