-- uses: build_events
WITH arrivals AS (
    SELECT id, min(export_hour) AS export_hour FROM pitches GROUP BY id
), first_events AS (
    SELECT id, min(built_at) AS built_at FROM build_events WHERE schedule = 'hourly' GROUP BY id
)
SELECT export_hour, count(*) AS pitches,
       count(*) FILTER (built_at = export_hour) AS at_once,
       count(*) FILTER (built_at > export_hour) AS later,
       count(*) - count(built_at) AS never,
       max(date_diff('second', export_hour, built_at)) / 3600 AS longest_wait_hours
FROM arrivals LEFT JOIN first_events USING (id)
GROUP BY export_hour
