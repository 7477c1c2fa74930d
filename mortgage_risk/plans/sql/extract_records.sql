SELECT file_path, line_no, base_name, file_date, map(list(column_name), list(field_value)) AS field
FROM (
    FROM source_file_load
    QUALIFY position = min(position) OVER (PARTITION BY file_path, line_no, column_name)
)
GROUP BY ALL
