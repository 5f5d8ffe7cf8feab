-- Retry counts per run and step, ranked highest first, ties by first seq.
WITH e AS (
    SELECT regexp_extract(file_path, 'run-([^/\\]*)', 1) AS run_id, line_no AS seq,
           regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \w+ +(?:job_id=\S+ )?(?:step=(\S+) )?(?:event=(\S+) )?(?:exception_type=\S+ )?message=', ['step', 'event']) AS g
    FROM log_lines
    WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \w+ +(?:job_id=\S+ )?(?:step=\S+ )?(?:event=\S+ )?(?:exception_type=\S+ )?message=')
), r AS (
    SELECT run_id, g.step AS step, count(*) AS retries, min(seq) AS first_seq
    FROM e WHERE g.event = 'retry' AND g.step <> '' GROUP BY run_id, g.step
)
SELECT run_id, step, retries, first_seq,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY retries DESC, first_seq) AS INTEGER) AS rank
FROM r
