-- Distinct job ids of unexpired history at 2026-04-01.
SELECT DISTINCT job_id FROM history
WHERE date_extracted BETWEEN TIMESTAMP '2026-03-29 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
