"""Parse semicolon-separated extracts, delivered as one row per line.

Encoding and column order vary by file. Both are detected per file and joined back to the lines,
so a file of any size is decoded with the same parallelism it is read with.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.functions import parsing
from mortgage_risk.functions.sql import case_when, literal, literals
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    with_global_row_number,
    select_columns,
    aggregate_by,
    top_n_per_key,
)

UNMAPPED_TARGET = "Unknown / Unmapped"
SAMPLE_SIZE = 10
# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
COLUMN_TYPES = ("empty", "integer", "float", "text")

CATALOG_SCHEMA = """
    file_path STRING, table_name STRING, encoding STRING, failed BOOLEAN,
    column_names ARRAY<STRING>, column_types ARRAY<STRING>, records BIGINT, skipped_lines BIGINT
"""

_DATE_SUFFIX_PATTERN = r"_([0-9]{8})\.csv\z"
_BASE_NAME_EXPR = f"regexp_replace(substring_index(file_path, '/', -1), r'{_DATE_SUFFIX_PATTERN}', '')"
_FILE_DATE_EXPR = parsing.parse_compact_date(
    f"regexp_extract(file_path, r'{_DATE_SUFFIX_PATTERN}', 1)"
)
_IS_RECORD = "line_no > 1 AND array_size(fields) <= array_size(header)"
_HAS_EXTRA_FIELDS = "line_no > 1 AND array_size(fields) > array_size(header)"
_NO_HEADER_ERROR = "'no header line'"


def _fields(line_col: str) -> str:
    """Return SQL that decodes a line with its file's encoding and splits it; null if empty."""
    decoded_line = (
        f"IF(encoding = 'utf-8', string({line_col}), decode({line_col}, 'ISO-8859-1'))"
    )
    return f"IF(length({line_col}) > 0, split({decoded_line}, ';'), NULL)"


def _trim_to_null_expr(field: str) -> str:
    return f"nullif(trim({field}), '')"


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its encoding, header (if any), base name and file date."""
    encodings = aggregate_by(
        lines,
        ["file_path"],
        encoding="IF(every(is_valid_utf8(string(raw_line))), 'utf-8', 'latin-1')",
    )
    first_lines = lines.filter("line_no = 1").select("file_path", "raw_line")
    return select_columns(
        encodings.join(first_lines, "file_path", "left"),
        "file_path",
        "encoding",
        header=_fields("raw_line"),
        base_name=_BASE_NAME_EXPR,
        file_date=_FILE_DATE_EXPR,
    )


def split_lines(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Join each line to its ``describe_files`` metadata and split it into ``fields``."""
    joined_df = join_lookup(lines, file_metadata, ["file_path"], "inner")
    return derive_columns(joined_df, fields=_fields("raw_line")).drop("raw_line")


def filter_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Keep the non-empty data lines that have no more fields than the header."""
    return parsed_lines.filter(_IS_RECORD)


def explode_field_values(parsed_lines: DataFrame) -> DataFrame:
    """Unpivot to one row per record and header position, so files of any schema fit one table."""
    exploded_df = filter_valid_records(parsed_lines).selectExpr(
        "*", "posexplode(header) AS (place, column_name)"
    )
    return exploded_df.selectExpr(
        "file_path",
        "line_no",
        "place + 1 AS position",
        "base_name",
        "file_date",
        "column_name",
        f"{_trim_to_null_expr('get(fields, place)')} AS field_value",
    )


def map_fields_by_header(parsed_lines: DataFrame) -> DataFrame:
    """Return records with a ``cells`` map keyed by header name, independent of column order."""
    value_expr = _trim_to_null_expr(
        "get(fields, int(array_position(header, name)) - 1)"
    )
    keys_expr = "array_distinct(header)"
    map_expr = (
        f"map_from_arrays({keys_expr}, transform({keys_expr}, name -> {value_expr}))"
    )
    return derive_columns(filter_valid_records(parsed_lines), cells=map_expr).drop(
        "header", "fields", "encoding"
    )


def align_columns(records: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Expand ``map_fields_by_header`` output into one column per header in ``column_mapping``."""
    aligned_cols = [
        F.try_element_at("cells", F.lit(header)).alias(name)
        for header, name in column_mapping.items()
    ]
    return records.select("file_path", "line_no", "file_date", *aligned_cols)


def column_names(headers: Sequence[str]) -> dict[str, str]:
    """Map each header to a unique column name.

    Empty, reserved and duplicate names (compared case-insensitively) get a position suffix.
    """
    used_names = {"", "file_path", "line_no", "file_date", "loaded_at", "loaded_by"}
    column_mapping = {}
    for position, header in enumerate(headers, start=1):
        name = header
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        column_mapping[header] = name
    return column_mapping


def read_extract(lines: DataFrame, base_name: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns as strings from all files of one extract."""
    # The ``contains`` predicate can be pushed down to the scan.
    extract_lines = lines.filter(
        f"contains(file_path, {literal(base_name)}) AND {_BASE_NAME_EXPR} = {literal(base_name)}"
    )
    return align_columns(
        map_fields_by_header(split_lines(extract_lines, describe_files(extract_lines))),
        {name: name for name in columns},
    )


def build_sheet_rows(lines: DataFrame) -> DataFrame:
    """Parse each file as a workbook sheet, numbering rows consecutively across all sheets."""
    sheet_rows = select_columns(
        filter_valid_records(split_lines(lines, describe_files(lines))),
        "file_path",
        "line_no",
        sheet_name=r"regexp_extract(file_path, r'([^/]*)\.csv\z')",
        headers="header",
        cells="transform(fields, cell -> nullif(cell, ''))",
    )
    return with_global_row_number(sheet_rows, ("file_path", "line_no"), "row_id").drop(
        "file_path", "line_no"
    )


def with_table_names(file_metadata: DataFrame) -> DataFrame:
    """Add a path-safe ``table_name`` from the base name, with a hash suffix to avoid collisions."""
    sanitised_name = "left(regexp_replace(lower(base_name), '[^a-z0-9_]', '_'), 100)"
    hash_suffix = f"IF({sanitised_name} = base_name, '', concat('-', md5(base_name)))"
    return derive_columns(
        file_metadata, table_name=f"concat('extract_', {sanitised_name}, {hash_suffix})"
    )


def infer_table_layouts(file_metadata: DataFrame) -> DataFrame:
    """Return each table's header names across all its files, with the lowest position of each."""
    header_names = file_metadata.selectExpr(
        "table_name", "base_name", "posexplode(header) AS (place, name)"
    )
    return aggregate_by(
        header_names, ("table_name", "base_name", "name"), position="min(place) + 1"
    )


def problems(parsed_lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Return parse errors: lines skipped for having extra fields, and files without a header."""
    skipped_lines = select_columns(
        parsed_lines.filter(_HAS_EXTRA_FIELDS),
        "file_path",
        "line_no",
        problem="'more fields than the header'",
        line="array_join(fields, ';')",
    )
    unreadable_files = select_columns(
        file_metadata.filter("header IS NULL"), "file_path", problem=_NO_HEADER_ERROR
    )
    return skipped_lines.unionByName(unreadable_files, allowMissingColumns=True)


def _profiles(parsed_lines: DataFrame) -> DataFrame:
    """Infer column types and count valid and skipped lines for each file that has a header."""
    type_index = case_when(
        [
            ("field IS NULL OR trim(field) = ''", "0"),
            (parsing.matches("field", "-?[0-9]+"), "1"),
            (f"{parsing.number('field')} IS NOT NULL", "2"),
        ],
        "3",
    )
    # Treat the header line as a record of empty fields so that every column position is present.
    empty_record = "array_repeat('', array_size(header))"
    flagged_lines = select_columns(
        parsed_lines.filter("header IS NOT NULL"),
        "file_path",
        record=_IS_RECORD,
        overlong=_HAS_EXTRA_FIELDS,
        cells=case_when([(_IS_RECORD, "fields"), ("line_no = 1", empty_record)]),
    )
    column_stats = aggregate_by(
        flagged_lines.selectExpr("*", "posexplode_outer(cells) AS (place, field)"),
        ("file_path", "place"),
        kind=f"array({literals(COLUMN_TYPES)})[max({type_index})]",
        records="count_if(record)",
        skipped="count_if(overlong)",
    )
    return aggregate_by(
        column_stats,
        ["file_path"],
        column_types="sort_array(collect_list(nvl2(place, struct(place, kind), NULL))).kind",
        records="max(records)",
        skipped_lines="sum(skipped)",
    )


def build_catalog(
    lines: DataFrame, file_metadata: DataFrame, targets: DataFrame
) -> DataFrame:
    """Describe each file: target table, encoding, inferred schema, counts, sample and any error.

    ``targets`` maps each ``base_name`` to its ``target`` table.
    """
    parsed_lines = split_lines(lines, file_metadata)
    first_records = top_n_per_key(
        filter_valid_records(parsed_lines).select("file_path", "line_no", "fields"),
        ["file_path"],
        "line_no",
        SAMPLE_SIZE,
        "place",
    )
    samples = aggregate_by(
        first_records,
        ["file_path"],
        sample="sort_array(collect_list(struct(place, fields))).fields",
    )
    files_with_targets = join_lookup(file_metadata, targets, ["base_name"])
    return select_columns(
        files_with_targets.join(_profiles(parsed_lines), "file_path", "left").join(
            samples, "file_path", "left"
        ),
        "file_path",
        table_name=f"coalesce(target, {literal(UNMAPPED_TARGET)})",
        encoding="encoding",
        failed="header IS NULL",
        column_names="coalesce(header, array())",
        column_types="coalesce(column_types, array())",
        records="coalesce(records, 0)",
        skipped_lines="coalesce(skipped_lines, 0)",
        sample="coalesce(sample, array())",
        error=f"IF(header IS NULL, {_NO_HEADER_ERROR}, NULL)",
    )
