-- Card text lines without blanks and badge lines.
SELECT c.run_id, c.seq,
       list_filter(list_transform(string_split(coalesce(c.text, ''), chr(10)),
                   lambda l: regexp_replace(l, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')),
               lambda l: l <> '' AND NOT regexp_matches(l, 'Easy Apply|Promoted|Actively recruiting|Be an early applicant|1 week ago|2 weeks ago|days ago|hours ago|Viewed')) AS lines
FROM (SELECT DISTINCT ON (run_id, seq) * FROM cards) c
