-- Distinct cards whose text has a title filter of their candidate as a whole word.
SELECT c.run_id, c.seq
FROM (SELECT DISTINCT ON (run_id, seq) * FROM cards) c LEFT JOIN profiles p USING (candidate_id)
WHERE p.title_filters IS NULL OR len(p.title_filters) = 0
   OR (c.text IS NOT NULL AND list_bool_or(list_transform(p.title_filters, lambda t:
          regexp_matches(replace(c.text, chr(10), ' '), '(?i)\b\Q' || t || '\E\b'))))
