-- Attempt outcomes per candidate, exact repeats once.
SELECT candidate_id,
       count(*) FILTER (WHERE attempted) AS attempted,
       count(*) FILTER (WHERE attempted AND result) AS submitted,
       count(*) FILTER (WHERE NOT attempted) AS skipped,
       count(*) FILTER (WHERE attempted AND NOT coalesce(result, false)) AS failed
FROM (SELECT DISTINCT * FROM applications)
GROUP BY candidate_id
