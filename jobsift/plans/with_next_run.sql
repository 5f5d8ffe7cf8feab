-- Next run after a run at 2026-03-31 09:30:00.
SELECT id,
       strftime(CASE WHEN frequency = 'weekly' THEN TIMESTAMP '2026-03-31 09:30:00' + to_days(7 * coalesce(interval_value, 1))
                     WHEN frequency = 'monthly' THEN TIMESTAMP '2026-03-31 09:30:00' + to_months(coalesce(interval_value, 1))
                     ELSE TIMESTAMP '2026-03-31 09:30:00' + to_days(coalesce(interval_value, 1)) END,
                '%Y-%m-%d %H:%M:%S') AS next_run_at,
       '2026-03-31 09:30:00' AS last_run_at
FROM schedules
