-- Every object of a readable landed file.
-- uses: landed_arrays
SELECT file_id, table_name, export_hour, unnest(items) AS item,
       generate_subscripts(items, 1) AS place
FROM landed_arrays
