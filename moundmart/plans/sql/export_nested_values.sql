-- uses: current_pitches
SELECT id, pitchInfo IS NOT NULL AS has_info,
       pitchInfo.target.x::DOUBLE AS target_x, pitchInfo.target.y::DOUBLE AS target_y,
       len(pitchInfo.tags)::INT AS tag_count,
       CASE WHEN pitchInfo.tags IS NOT NULL
            THEN coalesce(list_aggregate(pitchInfo.tags, 'string_agg', '|'), '') END AS tags
FROM current_pitches
