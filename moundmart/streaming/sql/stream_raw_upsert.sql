-- uses: current_pitches
SELECT * EXCLUDE (pitchInfo) FROM current_pitches
