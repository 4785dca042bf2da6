-- The last fetch of each article.
SELECT *, min(fetch_id) OVER (PARTITION BY url) AS first_fetch_id
FROM articles
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
