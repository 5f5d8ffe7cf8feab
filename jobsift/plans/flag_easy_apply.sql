-- Easy Apply flag of every distinct card.
SELECT run_id, seq, coalesce(contains(text, 'Easy Apply'), false) AS is_easy_apply
FROM (SELECT DISTINCT ON (run_id, seq) * FROM cards)
