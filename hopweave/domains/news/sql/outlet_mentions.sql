-- Each article of an outlet with each entity that it mentions.
SELECT outlet, entity_key, url, published_at FROM article_entity_mentions JOIN current_articles USING (url)
