-- Pages before each search's first 'No matching jobs found' page.
WITH p AS (SELECT DISTINCT search_id, page_offset, captured_at, contains(html, 'No matching jobs found') AS e
           FROM result_pages),
cut AS (SELECT search_id, min(page_offset) AS cut FROM p WHERE e GROUP BY search_id)
SELECT p.search_id, p.page_offset, p.captured_at FROM p LEFT JOIN cut USING (search_id)
WHERE cut.cut IS NULL OR p.page_offset < cut.cut
