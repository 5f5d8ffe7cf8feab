-- Accepted counts rolled up over run, candidate, location and search.
WITH d AS (
WITH c AS (
    SELECT DISTINCT ON (run_id, seq) * FROM cards
), k AS (
    SELECT run_id, seq, search_id, candidate_id, text,
           CASE WHEN regexp_full_match(coalesce(data_job_id, ''), '[0-9]+') THEN data_job_id
                ELSE list_filter(list_transform(hrefs, lambda h: coalesce(
                         nullif(regexp_extract(h, '/view/([0-9]+)', 1), ''),
                         nullif(regexp_extract(h, 'currentJobId=([0-9]+)', 1), ''),
                         nullif(regexp_extract(split_part(h, '?', 1), '-([0-9]+)$', 1), ''))),
                         lambda x: x IS NOT NULL)[1]
           END AS job_id
    FROM c
), seen AS (
    SELECT DISTINCT job_id FROM history
    WHERE date_extracted BETWEEN TIMESTAMP '2026-03-29 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
), f AS (
    SELECT k.*,
           row_number() OVER (PARTITION BY k.search_id, k.job_id ORDER BY k.seq) AS rn,
           k.job_id IN (SELECT job_id FROM seen) AS is_seen,
           CASE WHEN p.title_filters IS NULL OR len(p.title_filters) = 0 THEN true
                WHEN k.text IS NULL THEN false
                ELSE list_bool_or(list_transform(p.title_filters, lambda t:
                         regexp_matches(replace(k.text, chr(10), ' '),
                                        '(?i)\b\Q' || t || '\E\b')))
           END AS title_ok,
           coalesce(contains(lower(k.text), 'intern'), false) AS blocked
    FROM k LEFT JOIN profiles p ON p.candidate_id = k.candidate_id
), w AS (
    SELECT f.*,
           min(CASE WHEN job_id IS NOT NULL AND rn = 1 AND NOT is_seen AND title_ok AND NOT blocked
                    THEN seq END) OVER (PARTITION BY run_id, job_id) AS accepted_seq
    FROM f
)
SELECT run_id, seq, search_id, candidate_id, job_id,
       CASE WHEN job_id IS NULL THEN 'no_id'
            WHEN rn > 1 OR is_seen OR (accepted_seq IS NOT NULL AND seq > accepted_seq) THEN 'duplicate'
            WHEN NOT title_ok THEN 'title_miss'
            WHEN blocked THEN 'blocked'
            ELSE 'accepted' END AS disposition
FROM w
), a AS (
    SELECT s.run_id, s.candidate_id, s.search_location, s.search_id
    FROM d JOIN searches s USING (search_id) WHERE d.disposition = 'accepted'
)
SELECT CASE grouping(run_id, candidate_id, search_location, search_id)
            WHEN 15 THEN 'total' WHEN 7 THEN 'run' WHEN 3 THEN 'candidate' WHEN 1 THEN 'location'
            ELSE 'search' END AS level,
       run_id, candidate_id, search_location, search_id, count(*) AS accepted
FROM a GROUP BY ROLLUP (run_id, candidate_id, search_location, search_id)
