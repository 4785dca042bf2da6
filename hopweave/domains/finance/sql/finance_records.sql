-- The current record of each label and key.
SELECT * FROM finance_messages WHERE id IS NOT NULL QUALIFY feed_offset = max(feed_offset) OVER (PARTITION BY label, id)
