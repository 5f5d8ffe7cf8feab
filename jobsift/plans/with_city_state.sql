-- City and state of each stored history location.
SELECT id,
       CASE WHEN contains(location, ',') THEN trim(string_split(location, ',')[1]) ELSE '' END AS city,
       CASE WHEN contains(location, ',') THEN trim(string_split(location, ',')[2]) ELSE '' END AS state
FROM history
