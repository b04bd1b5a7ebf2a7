-- The landed files that are one JSON array of objects, with those objects.
SELECT file_id, table_name, export_hour, json_extract(document, '$[*]') AS items
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM landing_files)
WHERE json_type(document) = 'ARRAY'
  AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
