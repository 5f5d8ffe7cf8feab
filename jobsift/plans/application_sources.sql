-- Applications per keyword and place of the search that last found the job before.
WITH shown AS (
    SELECT captured_at, run_id, seq, search_id,
       CASE WHEN regexp_full_match(coalesce(data_job_id, ''), '[0-9]+') THEN data_job_id
            ELSE list_filter(list_transform(hrefs, lambda h: coalesce(
                     nullif(regexp_extract(h, '/view/([0-9]+)', 1), ''),
                     nullif(regexp_extract(h, 'currentJobId=([0-9]+)', 1), ''),
                     nullif(regexp_extract(split_part(h, '?', 1), '-([0-9]+)$', 1), ''))),
                     lambda x: x IS NOT NULL)[1]
       END AS job_id
    FROM cards
), tries AS (
    SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM applications WHERE attempted)
), credited AS (
    SELECT n, any_value(t.job_id) AS job_id, any_value(t.result) AS result,
           arg_max(s.search_id, (s.captured_at, s.run_id, s.seq)) AS search_id
    FROM tries t LEFT JOIN shown s ON s.job_id = t.job_id AND s.captured_at <= t."timestamp"
    GROUP BY n
)
SELECT keyword, search_location, count(*) AS attempts, count(*) FILTER (WHERE result) AS submitted,
       count(DISTINCT job_id) AS jobs
FROM credited LEFT JOIN searches USING (search_id)
GROUP BY keyword, search_location
