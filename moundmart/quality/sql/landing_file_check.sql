-- uses: landed_items
WITH ids AS (
    SELECT file_id, place,
           CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN item ->> 'id' END AS id
    FROM landed_items
)
SELECT file_id, table_name, export_hour,
       CASE WHEN count(place) > 0 THEN 'ok'
            WHEN file_id IN (SELECT file_id FROM landed_arrays) THEN 'empty'
            ELSE 'corrupt' END AS status,
       count(place) AS item_count, count(place) - count(id) AS without_id,
       count(id) - count(DISTINCT id) AS repeated_ids
FROM landing_files LEFT JOIN ids USING (file_id)
GROUP BY file_id, table_name, export_hour
