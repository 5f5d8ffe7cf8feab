-- Distinct cards not applied to and not exactly a blocklist entry.
SELECT run_id, seq FROM (SELECT DISTINCT ON (run_id, seq) * FROM cards)
WHERE NOT coalesce(contains(text, 'Applied') OR text = 'intern', false)
