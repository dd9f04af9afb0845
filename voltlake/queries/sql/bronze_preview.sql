SELECT row_number() OVER (ORDER BY source_file_name, source_file_row, make NULLS LAST, model NULLS LAST,
                                   model_year NULLS LAST) AS rank_no,
       source_file_name, source_file_row, make, model, model_year, count(*) OVER () AS rows_loaded
FROM ${raw_fields}
QUALIFY rank_no <= 5
