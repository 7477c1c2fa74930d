WITH files AS (
    SELECT file_path, base_name, utf8, header,
        count(*) FILTER (line_no > 1 AND len(fields) <= len(header)) AS records,
        count(*) FILTER (line_no > 1 AND len(fields) > len(header)) AS skipped_lines
    FROM extract_lines
    GROUP BY ALL
), judged AS (
    SELECT file_path, position,
        CASE WHEN count(field_value) = 0 THEN 'empty'
             WHEN bool_and(regexp_full_match(field_value, '-?\d+')) THEN 'integer'
             WHEN bool_and(regexp_full_match(field_value, '-?\d+|-?\d{1,15}\.\d+')) THEN 'float'
             ELSE 'text' END AS kind
    FROM source_file_load
    GROUP BY ALL
)
SELECT
    file_path, coalesce(text_value, 'Unknown / Unmapped') AS table_name,
    if(utf8, 'utf-8', 'latin-1') AS encoding, header IS NULL AS failed,
    coalesce(header, []) AS column_names,
    coalesce(kinds, ['empty' FOR name IN header], []) AS column_types, records, skipped_lines
FROM files
LEFT JOIN (SELECT file_path, list(kind ORDER BY position) AS kinds FROM judged GROUP BY ALL)
    USING (file_path)
LEFT JOIN model_parameters ON parameter_set = 'file_table' AND key1 = base_name
