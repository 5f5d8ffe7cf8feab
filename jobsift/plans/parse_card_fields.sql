-- Lower-cased title, company and location of every distinct card.
WITH c AS (SELECT DISTINCT ON (run_id, seq) * FROM cards),
l AS (
    SELECT c.*, list_filter(list_transform(string_split(coalesce(c.text, ''), chr(10)),
                   lambda l: regexp_replace(l, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')),
               lambda l: l <> '' AND NOT regexp_matches(l, 'Easy Apply|Promoted|Actively recruiting|Be an early applicant|1 week ago|2 weeks ago|days ago|hours ago|Viewed')) AS lines,
           regexp_replace(string_split(c.company_text, chr(10))[1], '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS picked,
           CASE WHEN c.location_text IS NOT NULL
                THEN regexp_replace(string_split(c.location_text, chr(10))[1], '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')
                ELSE c.search_location END AS loc0
    FROM c
), f AS (
    SELECT run_id, seq,
           coalesce(lines[1], 'Unknown') AS title,
           CASE WHEN company_text IS NULL OR picked = 'Unknown' THEN coalesce(lines[2], 'Unknown') ELSE picked END AS company,
           CASE WHEN (loc0 = search_location OR loc0 = 'Unknown') AND lines[3] IS NOT NULL
                     AND NOT contains(lines[3], 'ago') AND NOT contains(lines[3], 'Apply')
                THEN lines[3] ELSE loc0 END AS location
    FROM l
)
SELECT run_id, seq,
       lower(regexp_replace(replace(title, chr(10), ' '), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS title,
       lower(regexp_replace(replace(company, chr(10), ' '), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS company,
       lower(regexp_replace(replace(location, chr(10), ' '), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS location
FROM f
