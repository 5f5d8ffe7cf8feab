-- Jobs whose last failure no save follows, over all runs.
WITH e AS (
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
), saved AS (
    SELECT job_id, max((ts, run_id, seq)) AS last FROM e WHERE event = 'job_saved' GROUP BY job_id
), since AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.job_id ORDER BY ts DESC, run_id DESC, seq DESC) AS back,
           count(*) OVER (PARTITION BY e.job_id) AS failures
    FROM e LEFT JOIN saved USING (job_id)
    WHERE event = 'job_failed' AND job_id IS NOT NULL AND (last IS NULL OR (ts, run_id, seq) > last)
)
SELECT job_id, run_id, step, exception_type, ts AS failed_at, failures,
       'https://www.jobboard.example/jobs/view/' || job_id AS url
FROM since WHERE back = 1
