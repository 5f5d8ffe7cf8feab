-- Job ids attempted strictly within 48 hours before 2026-03-24.
SELECT job_id FROM applications WHERE "timestamp" > TIMESTAMP '2026-03-22 00:00:00'
