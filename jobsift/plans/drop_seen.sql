-- Distinct cards with an id not in the seen set at 2026-04-01.
WITH k AS (
    SELECT DISTINCT ON (run_id, seq) run_id, seq,
           CASE WHEN regexp_full_match(coalesce(data_job_id, ''), '[0-9]+') THEN data_job_id
                ELSE list_filter(list_transform(hrefs, lambda h: coalesce(
                         nullif(regexp_extract(h, '/view/([0-9]+)', 1), ''),
                         nullif(regexp_extract(h, 'currentJobId=([0-9]+)', 1), ''),
                         nullif(regexp_extract(split_part(h, '?', 1), '-([0-9]+)$', 1), ''))),
                         lambda x: x IS NOT NULL)[1]
           END AS job_id
    FROM cards
)
SELECT run_id, seq, job_id FROM k
WHERE job_id IS NOT NULL AND job_id NOT IN (
    SELECT job_id FROM history
    WHERE date_extracted BETWEEN TIMESTAMP '2026-03-29 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00')
