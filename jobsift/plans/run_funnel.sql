-- Per run: card funnel from dispositions and counters from the run log.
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
), e AS (
SELECT regexp_extract(file_path, 'run-([^/\\]*)', 1) AS run_id, line_no AS seq,
           try_strptime(g.ts, '%Y-%m-%d %H:%M:%S') AS ts, g.level AS level,
           nullif(g.job_id, '') AS job_id, nullif(g.step, '') AS step, nullif(g.event, '') AS event,
           nullif(g.exception_type, '') AS exception_type, g.message AS message
    FROM (SELECT *, regexp_extract(line,
              '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\w+) +(?:job_id=(\S+) )?(?:step=(\S+) )?(?:event=(\S+) )?(?:exception_type=(\S+) )?message=(.*)$',
              ['ts', 'level', 'job_id', 'step', 'event', 'exception_type', 'message']) AS g
          FROM log_lines)
    WHERE regexp_matches(line, '(?s)^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \w+ +(?:job_id=\S+ )?(?:step=\S+ )?(?:event=\S+ )?(?:exception_type=\S+ )?message=')
      AND try_strptime(g.ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), dc AS (
    SELECT run_id, count(*) FILTER (WHERE job_id IS NOT NULL) AS found,
           count(*) FILTER (WHERE disposition = 'accepted') AS saved,
           count(*) FILTER (WHERE disposition IN ('duplicate', 'title_miss', 'blocked')) AS skipped,
           count(*) FILTER (WHERE disposition = 'no_id') AS no_id
    FROM d GROUP BY run_id
), ec AS (
    SELECT run_id, count(*) FILTER (WHERE event = 'page_loaded') AS pages,
           count(*) FILTER (WHERE event = 'job_failed') AS failed,
           count(*) FILTER (WHERE level = 'ERROR') AS errors,
           count(*) FILTER (WHERE level = 'WARNING') AS warnings,
           count(*) FILTER (WHERE event = 'retry') AS retries,
           CAST(epoch_us(max(ts)) - epoch_us(min(ts)) AS DOUBLE) / 60000000.0 AS minutes
    FROM e GROUP BY run_id
)
SELECT coalesce(dc.run_id, ec.run_id) AS run_id,
       coalesce(found, 0) AS found, coalesce(saved, 0) AS saved, coalesce(skipped, 0) AS skipped,
       coalesce(no_id, 0) AS no_id, coalesce(pages, 0) AS pages, coalesce(failed, 0) AS failed,
       coalesce(errors, 0) AS errors, coalesce(warnings, 0) AS warnings, coalesce(retries, 0) AS retries,
       minutes
FROM dc FULL JOIN ec ON dc.run_id = ec.run_id
