-- uses: stored_batters
SELECT * EXCLUDE (schedule) FROM stored_batters WHERE schedule = 'twice'
