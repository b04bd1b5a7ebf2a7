-- uses: first_mart
SELECT * EXCLUDE (pitching_id) FROM first_mart
