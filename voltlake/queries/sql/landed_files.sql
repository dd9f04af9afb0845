-- An upload never overwrites, so the earliest one of each name is the file.
SELECT file_name, content
FROM registration_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at, content) = 1
