SELECT city, entry.file_key AS file_key, source_ord, regexp_extract(entry.url, '[^/]*$') AS file_name,
       CASE WHEN content IS NULL THEN 'missing' ELSE 'saved' END AS status,
       octet_length(content) AS byte_count, sha256(content) AS sha256
FROM (SELECT city, source_ord, unnest(files) AS entry FROM town_manifest)
LEFT JOIN town_files ON town_files.url = entry.url
