SELECT
    file_id,
    kind,
    file_name,
    received_at,
    CASE WHEN width IS NULL THEN 'no_header'
         WHEN collides THEN 'name_collision'
         WHEN widest > width THEN 'long_record' ELSE 'loaded' END AS status
FROM extract_files
LEFT JOIN (SELECT file_id, count(*) AS width, bool_or(collides) AS collides FROM {normalize_headers} GROUP BY ALL)
    USING (file_id)
LEFT JOIN (SELECT file_id, max(len(cells)) AS widest FROM {file_records} GROUP BY ALL) USING (file_id)
