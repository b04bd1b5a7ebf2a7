-- The current events, with their game, situation and player keys.
-- uses: play_versions
SELECT * FROM play_versions WHERE is_current
