-- Distinct cards whose text has no blocklisted word ('intern').
SELECT run_id, seq FROM (SELECT DISTINCT ON (run_id, seq) * FROM cards)
WHERE NOT coalesce(contains(lower(text), 'intern'), false)
