-- Grid searches times the radius buckets each runs.
WITH r AS (
    SELECT p.candidate_id,
           CASE WHEN coalesce(len(p.keywords), 0) > 0 THEN p.keywords ELSE coalesce(s.default_keywords, []) END AS keywords,
           CASE WHEN coalesce(len(p.locations), 0) > 0 THEN p.locations
                ELSE [coalesce(s.default_location, 'United States')] END AS locations,
           CAST(CASE WHEN p.distance_miles IS NOT NULL AND p.distance_miles <> 0 THEN p.distance_miles
                     ELSE coalesce(s.distance_miles, 50) END AS INTEGER) AS max_radius,
           CASE WHEN lower(coalesce(s.search_timespan, '24h')) IN ('24h', '24 hours', '1d') THEN 'r86400'
                WHEN lower(coalesce(s.search_timespan, '24h')) IN ('7d', '7 days', '1 week') THEN 'r604800'
                ELSE coalesce(s.search_timespan, '24h') END AS timespan,
           CAST(coalesce(s.jobs_per_location_limit, 999) AS INTEGER) AS location_cap,
           CAST(coalesce(s.total_run_limit, 9999) AS INTEGER) AS search_cap,
           coalesce(s.distance_buckets, [5, 10, 25, 50, 100]) AS buckets,
           p.title_filters, p.job_type_filters, p.run_extract_jobs
    FROM profiles p CROSS JOIN settings s
), a AS (
    SELECT * FROM r WHERE run_extract_jobs
), k AS (
    SELECT *, unnest(range(len(keywords))) AS kp FROM a
), g AS (
    SELECT *, unnest(range(len(locations))) AS lp FROM k
), x AS (
    SELECT *, CASE WHEN len(list_filter(buckets, lambda b: b <= max_radius)) > 0
                   THEN list_filter(buckets, lambda b: b <= max_radius) ELSE [max_radius] END AS radii
    FROM g
), y AS (
    SELECT *, unnest(range(len(radii))) AS bp FROM x
)
SELECT candidate_id, CAST(kp AS INTEGER) AS keyword_pos, CAST(lp AS INTEGER) AS location_pos,
       CAST(bp AS INTEGER) AS bucket_pos, keywords[kp + 1] AS keyword, locations[lp + 1] AS location,
       CAST(radii[bp + 1] AS INTEGER) AS radius
FROM y
