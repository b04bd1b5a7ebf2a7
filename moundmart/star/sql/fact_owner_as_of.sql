-- uses: plays, owner_versions, save_times
SELECT id AS pitching_id, owner AS owner_id, saved_at, owner_key, valid_from,
       CASE WHEN valid_from <= saved_at THEN 'valid' WHEN valid_from > saved_at THEN 'earliest'
            ELSE 'none' END AS match_kind
FROM plays
LEFT JOIN save_times USING (updated_at)
LEFT JOIN owner_versions v ON v.owner_id = owner AND saved_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from) = 1
