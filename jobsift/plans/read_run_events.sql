-- Parsed run-log events, one per line that parses.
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
