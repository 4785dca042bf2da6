"""Banking: people, companies, accounts and loans, ingested from a single stream of mixed record types.

Input: `finance_feed` has one row per message, with `feed_offset` (feed order), `phase` (snapshot or incremental)
and a JSON `payload`. For each label and key, the record with the highest offset is the current version.
"""
