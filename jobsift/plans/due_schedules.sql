-- Schedules due at 2026-03-20 00:00:00.
WITH p AS (
    SELECT id, automation_workflow_id,
           coalesce(try_strptime(next_run_at, '%Y-%m-%d %H:%M:%S.%f'),
                    try_strptime(next_run_at, '%Y-%m-%d %H:%M:%S')) AS next_run
    FROM schedules
)
SELECT * FROM p WHERE next_run IS NULL OR next_run <= TIMESTAMP '2026-03-20 00:00:00'
