-- Each save of a pitch, with the first export that delivered it.
-- uses: save_times
SELECT id, owner, saved_at, min(export_hour) AS first_export
FROM pitches JOIN save_times ON updated_at = updatedAt GROUP BY ALL
