-- Every pitch's save time that is a real time in the app's format.
SELECT updated_at, TRY_CAST(left(updated_at, 23) AS TIMESTAMP) AS saved_at
FROM (SELECT DISTINCT updatedAt AS updated_at FROM pitches)
WHERE strftime(saved_at, '%Y-%m-%dT%H:%M:%S.%gZ') = updated_at
