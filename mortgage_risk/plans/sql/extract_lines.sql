WITH judged AS (
    SELECT *, bool_and(try(decode(raw_line)) IS NOT NULL) OVER (PARTITION BY file_path) AS utf8
    FROM source_lines
), decoded AS (
    SELECT file_path, line_no, utf8,
        if(utf8, try(decode(raw_line)), array_to_string([
            chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(raw_line), '..')], ''))
            AS line
    FROM judged
)
SELECT
    file_path, line_no, utf8, string_split(nullif(line, ''), ';') AS fields,
    any_value(if(line_no = 1, fields, NULL)) OVER (PARTITION BY file_path) AS header,
    regexp_replace(string_split(file_path, '/')[-1], '_\d{8}\.csv$', '') AS base_name,
    try_strptime(regexp_extract(file_path, '_((19|2\d)\d{6})\.csv$', 1), '%Y%m%d')::DATE
        AS file_date
FROM decoded
