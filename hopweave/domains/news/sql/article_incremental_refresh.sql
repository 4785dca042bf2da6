WITH compared AS (
    SELECT *, coalesce(coalesce(body, '') != lag(coalesce(body, '')) OVER (PARTITION BY url ORDER BY fetch_id), true)
                  AS changed
    FROM articles
)
SELECT url, count(*) AS fetches, count(*) FILTER (changed) AS processed,
       max(fetch_id) FILTER (changed) AS stored_fetch_id,
       arg_max(sha256(coalesce(body, '')), fetch_id) FILTER (changed) AS content_hash,
       arg_max(coalesce(len(extractions), 0), fetch_id) FILTER (changed) AS stored_extractions
FROM compared
GROUP BY url
