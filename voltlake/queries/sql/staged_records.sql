-- One row per record of a staged document, with the document's column names if it declares any.
SELECT source_file_name, doc_index, header, generate_subscripts(records, 1) - 1 AS source_file_row,
       json_extract_string(unnest(records), '$[*]') AS raw_data
FROM (
    SELECT *, CASE WHEN list_distinct(json_type(document, '$.meta.columns[*]')) = ['VARCHAR']
                   THEN json_extract_string(document, '$.meta.columns[*]') END AS header
    FROM ${staged_documents}
)
