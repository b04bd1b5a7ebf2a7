-- uses: stored_facts
SELECT * EXCLUDE (schedule) FROM stored_facts WHERE schedule = 'twice'
