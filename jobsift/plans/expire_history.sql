-- History rows kept at 2026-03-20 (three-day retention).
SELECT * FROM history WHERE date_extracted >= TIMESTAMP '2026-03-17 00:00:00'
