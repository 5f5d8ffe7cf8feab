-- Job and company from each attempt's page title, notification count removed.
SELECT "timestamp", job_id, page_title,
       nullif(regexp_extract(string_split(page_title, ' | ')[1],
                             '\(?\p{Nd}?\)?[\s\p{Z}]*([\pL\pN_].*)', 1), '') AS job,
       nullif(regexp_extract(string_split(page_title, ' | ')[2],
                             '\(?\p{Nd}?\)?[\s\p{Z}]*([\pL\pN_].*)', 1), '') AS company
FROM applications
