-- uses: pitch_events
SELECT * FROM pitch_events
