-- Latest facet codes per candidate and keyword, attached to each search.
WITH p AS (
    SELECT r.search_id, r.page_offset, r.captured_at, s.candidate_id, s.keyword,
           CASE WHEN contains(r.url, 'f_T=') THEN regexp_extract(r.url, 'f_T=([^&]*)', 1) END AS f_t,
           CASE WHEN contains(r.url, 'f_JT=') THEN regexp_extract(r.url, 'f_JT=([^&]*)', 1) END AS f_jt
    FROM result_pages r JOIN searches s USING (search_id)
), pair AS (
    SELECT candidate_id, keyword,
           arg_max(f_t, (captured_at, search_id, page_offset)) FILTER (WHERE f_t IS NOT NULL) AS f_t,
           arg_max(f_jt, (captured_at, search_id, page_offset)) FILTER (WHERE f_jt IS NOT NULL) AS f_jt
    FROM p GROUP BY candidate_id, keyword
)
SELECT s.search_id, pair.f_t, pair.f_jt FROM searches s LEFT JOIN pair USING (candidate_id, keyword)
