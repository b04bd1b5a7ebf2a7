-- uses: landed_items
WITH fields AS (
    SELECT table_name, export_hour, f.key AS field_name, f.type AS kind
    FROM landed_items, json_each(item) f
    QUALIFY row_number() OVER (PARTITION BY file_id, place, f.key ORDER BY f.id DESC) = 1
), batches AS (
    SELECT table_name, export_hour, count(*) AS items FROM landed_items GROUP BY ALL
), first_fields AS (
    SELECT DISTINCT table_name, field_name FROM fields f
    WHERE export_hour = (SELECT min(export_hour) FROM batches WHERE table_name = f.table_name)
), listed AS (
    SELECT table_name, export_hour, field_name FROM fields
    UNION SELECT table_name, export_hour, field_name
    FROM batches JOIN first_fields USING (table_name)
)
SELECT table_name, export_hour, field_name,
       (table_name, field_name) IN (SELECT (table_name, field_name) FROM first_fields) AS in_first,
       items - count(kind) AS absent,
       count(*) FILTER (kind = 'NULL') AS null_values,
       count(*) FILTER (kind = 'VARCHAR') AS text_values,
       count(*) FILTER (kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS number_values,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values
FROM listed
JOIN batches USING (table_name, export_hour)
LEFT JOIN fields USING (table_name, export_hour, field_name)
GROUP BY table_name, export_hour, field_name, items
