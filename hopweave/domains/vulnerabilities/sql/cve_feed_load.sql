WITH entries AS (
    SELECT file_id, unnest(cves) AS cve, generate_subscripts(cves, 1) AS entry_no
    FROM (SELECT file_id, doc -> '$.vulnerabilities[*].cve' AS cves FROM readable_downloads WHERE kind = 'cve')
)
SELECT cve ->> 'id' AS cve_id,
       nullif(cve ->> 'sourceIdentifier', '') AS source_identifier,
       TRY_CAST(cve ->> 'published' AS TIMESTAMPTZ) AS published,
       TRY_CAST(cve ->> 'lastModified' AS TIMESTAMPTZ) AS last_modified,
       nullif(cve ->> 'vulnStatus', '') AS vuln_status,
       nullif(trim([d ->> 'value' FOR d IN json_extract(cve, '$.descriptions[*]') IF (d ->> 'lang') = 'en'][1],
                   E' \t\r\n'), '') AS description_en,
       nullif(metric ->> '$.cvssData.vectorString', '') AS vector_string,
       TRY_CAST(metric ->> '$.cvssData.baseScore' AS DECIMAL(3, 1)) AS base_score,
       nullif(metric ->> '$.cvssData.baseSeverity', '') AS base_severity,
       TRY_CAST(metric ->> 'exploitabilityScore' AS DECIMAL(3, 1)) AS exploitability_score,
       TRY_CAST(metric ->> 'impactScore' AS DECIMAL(3, 1)) AS impact_score,
       nullif(list_aggregate(
           [d ->> 'value' FOR d IN json_extract(cve, '$.weaknesses[*].description[*]') IF (d ->> 'lang') = 'en'],
           'string_agg', ','), '') AS weaknesses,
       nullif(list_aggregate(cve ->> '$.references[*].url', 'string_agg', ','), '') AS reference_urls
FROM (SELECT *, cve -> '$.metrics.cvssMetricV31[0]' AS metric FROM entries)
WHERE cve_id != ''
QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC NULLS LAST, file_id DESC, entry_no DESC) = 1
