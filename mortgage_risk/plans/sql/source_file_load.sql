SELECT file_path, line_no, position::INT AS position, base_name, file_date,
    header[position] AS column_name, nullif(trim(fields[position], ' '), '') AS field_value
FROM (SELECT *, generate_subscripts(header, 1) AS position FROM extract_lines)
WHERE line_no > 1 AND len(fields) <= len(header)
