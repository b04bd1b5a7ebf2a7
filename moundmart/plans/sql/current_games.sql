-- Each game's row of its last export.
FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_hour DESC) = 1
