SELECT a.outlet AS outlet_a, b.outlet AS outlet_b, entity_key,
       count(DISTINCT a.url) AS articles_a, count(DISTINCT b.url) AS articles_b, count(*) AS paths,
       first(a.url ORDER BY a.published_at DESC NULLS LAST, a.url) AS latest_url_a,
       first(b.url ORDER BY b.published_at DESC NULLS LAST, b.url) AS latest_url_b
FROM outlet_mentions a JOIN outlet_mentions b USING (entity_key)
WHERE a.outlet < b.outlet
GROUP BY a.outlet, b.outlet, entity_key
