-- uses: landed_items
SELECT table_name, item ->> 'id' AS id, item ->> 'owner' AS owner,
       item ->> 'updatedAt' AS updated_at,
       export_hour, file_id
FROM landed_items
WHERE table_name IN ('games', 'situations', 'pitches') AND json_type(item, '$.id') = 'VARCHAR'
QUALIFY row_number() OVER (
    PARTITION BY table_name, id ORDER BY export_hour DESC, file_id DESC, place DESC) = 1
