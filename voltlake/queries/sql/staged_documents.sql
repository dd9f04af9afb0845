-- One row per document of a sound registration file, and one per corrupt file.
WITH files AS (
    SELECT file_name, CASE WHEN json_valid(content) THEN content::json END AS root
    FROM ${landed_files}
    WHERE starts_with(file_name, 'registrations/') AND NOT regexp_full_match(content, '[ \t\r\n]*')
), listed AS (
    SELECT file_name, CASE WHEN json_type(root) = 'ARRAY' THEN json_extract(root, '$[*]') ELSE [root] END AS documents
    FROM files
), documents AS (
    SELECT file_name, generate_subscripts(documents, 1) - 1 AS doc_index, unnest(documents) AS document FROM listed
), judged AS (
    SELECT *, bool_or(
        json_type(document) IS DISTINCT FROM 'OBJECT'
        OR coalesce(json_type(document, '$.data'), 'NULL') NOT IN ('NULL', 'ARRAY')
        OR len(list_filter(json_type(document, '$.data[*]'), lambda kind: kind <> 'ARRAY')) > 0
    ) OVER (PARTITION BY file_name) AS is_corrupt
    FROM documents
)
SELECT file_name AS source_file_name, doc_index, is_corrupt, document,
       CASE WHEN NOT is_corrupt THEN json_extract(document, '$.data[*]') END AS records
FROM judged
WHERE NOT is_corrupt OR doc_index = 0
