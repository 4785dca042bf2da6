"""A news corpus as a graph of articles, outlets, entities and claims.

Input: `articles` has one row per fetch, with `fetch_id` (fetch order), `url`, `title`, `outlet`, `author`,
`category`, `published_at`, `body`, and an `extractions` array of annotations.
"""
