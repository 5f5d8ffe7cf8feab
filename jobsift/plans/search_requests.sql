-- Request URL of every search and page start (settings timespan 24h as the default).
WITH s AS (
    SELECT search_id, keyword, search_location, timespan, experience_levels, distance_miles,
           unnest(range(0, 1000, 25)) AS start
    FROM searches
), m AS (
    SELECT *, coalesce(timespan, (SELECT search_timespan FROM settings)) AS span FROM s
)
SELECT search_id, CAST(start AS INTEGER) AS start,
       'https://www.jobboard.example/jobs/search/?keywords='
       || CASE WHEN length(keyword) < 4 THEN '%22' || replace(keyword, ' ', '%20') || '%22'
               ELSE replace(keyword, ' ', '%20') END
       || '&location='
       || CASE WHEN regexp_full_match(search_location, '[0-9]+') AND length(search_location) = 6 THEN search_location || ', India'
               WHEN regexp_full_match(search_location, '[0-9]+') AND length(search_location) = 5 THEN search_location || ', United States'
               ELSE search_location END
       || '&f_TPR='
       || CASE WHEN lower(span) IN ('24h', '24 hours', '1d') THEN 'r86400'
               WHEN lower(span) IN ('7d', '7 days', '1 week') THEN 'r604800'
               ELSE span END
       || '&start=' || CAST(start AS VARCHAR)
       || CASE WHEN coalesce(len(experience_levels), 0) > 0
               THEN '&f_E=' || array_to_string(experience_levels, ',') ELSE '' END
       || CASE WHEN coalesce(distance_miles, 0) <> 0
               THEN '&f_D=' || CAST(distance_miles AS VARCHAR) || '&distance=' || CAST(distance_miles AS VARCHAR)
               ELSE '' END
       || '&sortBy=DD&origin=JOB_SEARCH_PAGE_LOCATION_AUTOCOMPLETE&refresh=true' AS url
FROM m
