-- One run-log row per run folded from its events.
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
)
SELECT run_id,
       CASE WHEN count(*) FILTER (WHERE event = 'run_end') = 0 THEN 'interrupted'
            ELSE nullif(regexp_extract(arg_max(message, seq) FILTER (WHERE event = 'run_end'), 'status=(\S+)', 1), '')
       END AS status,
       coalesce(arg_min(ts, seq) FILTER (WHERE event = 'run_start'), min(ts)) AS started_at,
       arg_max(ts, seq) FILTER (WHERE event = 'run_end') AS finished_at,
       count(*) FILTER (WHERE event = 'job_saved') AS records_processed,
       substring(arg_max(message, seq) FILTER (WHERE level = 'ERROR'), 1, 250) AS error_summary,
       struct_pack(searches := count(*) FILTER (WHERE event = 'search_start'),
                   pages := count(*) FILTER (WHERE event = 'page_loaded'),
                   errors := count(*) FILTER (WHERE level = 'ERROR'),
                   warnings := count(*) FILTER (WHERE level = 'WARNING')) AS metadata
FROM e GROUP BY run_id
