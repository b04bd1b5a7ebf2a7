-- uses: first_mart
SELECT *, mart_rows / nullif(event_rows, 0) AS ratio, coalesce(ratio >= 0.8, true) AS passed
FROM (SELECT (SELECT count(*) FROM plays) AS event_rows, count(*) AS mart_rows FROM first_mart)
