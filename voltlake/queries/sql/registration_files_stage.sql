SELECT source_file_name, doc_index, len(records) AS record_count, is_corrupt,
       TIMESTAMP '2026-06-01 00:00:00' AS loaded_at
FROM ${staged_documents}
