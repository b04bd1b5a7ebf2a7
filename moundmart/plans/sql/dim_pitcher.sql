-- uses: stored_pitchers
SELECT * EXCLUDE (schedule) FROM stored_pitchers WHERE schedule = 'twice'
