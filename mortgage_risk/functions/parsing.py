"""Strict parsers for raw text fields.

Leading and trailing spaces are allowed; any other malformed input (``1e5``, ``12,5``, 31 February)
parses to null. A plain cast is much more permissive and would silently produce wrong values.
"""

from __future__ import annotations

from mortgage_risk.functions.sql import literals

# The ECB template's codes for "no data".
ECB_NO_DATA = ("ND", "ND,1", "ND,2", "ND,3", "ND,4", "ND,5", "ND,6")

_YEAR_PATTERN = "(?:19|2[0-9])[0-9]{2}"
_TWO_DIGIT_PATTERN = "[0-9]{2}"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regex, ignoring leading and trailing spaces."""
    return rf"({text} RLIKE r'^ *{pattern} *\z')"


def _cast_if_matches(text: str, pattern: str, normalized: str, as_type: str) -> str:
    return f"IF({matches(text, pattern)}, try_cast({normalized} AS {as_type}), NULL)"


def number(text: str, as_type: str = "DOUBLE") -> str:
    """Parse a number with an optional decimal point."""
    return _cast_if_matches(text, r"-?[0-9]{1,15}(?:\.[0-9]+)?", text, as_type)


def parse_comma_decimal(text: str, as_type: str = "DOUBLE") -> str:
    """Parse a number with either a comma or a point as its decimal separator."""
    return _cast_if_matches(
        text, "-?[0-9]{1,15}(?:[.,][0-9]+)?", f"replace({text}, ',', '.')", as_type
    )


def whole_number(text: str) -> str:
    """Parse an integer, accepting spreadsheet-style values such as ``360.00``."""
    return _cast_if_matches(
        text, r"-?[0-9]{1,9}(?:\.0+)?", f"substring_index({text}, '.', 1)", "INT"
    )


def iso_date(text: str) -> str:
    """Parse a YYYY-MM-DD date."""
    return _cast_if_matches(
        text, f"{_YEAR_PATTERN}-{_TWO_DIGIT_PATTERN}-{_TWO_DIGIT_PATTERN}", text, "DATE"
    )


def day_first_date(text: str, separators: str = "-") -> str:
    """Parse a DD-MM-YYYY date that uses any of the given separators."""
    parts = (
        f"substr(trim({text}), {substr_args})"
        for substr_args in ("7, 4", "4, 2", "1, 2")
    )
    pattern = f"[{separators}]".join(
        (_TWO_DIGIT_PATTERN, _TWO_DIGIT_PATTERN, _YEAR_PATTERN)
    )
    return _cast_if_matches(
        text, pattern, f"concat_ws('-', {', '.join(parts)})", "DATE"
    )


def parse_compact_date(text: str) -> str:
    """Parse a YYYYMMDD date."""
    return iso_date(f"regexp_replace({text}, '^(....)(..)', '$1-$2-')")


def year_month(text: str) -> str:
    """Parse YYYY-MM as the first day of that month."""
    return _cast_if_matches(text, f"{_YEAR_PATTERN}-{_TWO_DIGIT_PATTERN}", text, "DATE")


def has_month_at(text: str, position: int, separator: str) -> str:
    """Check whether the text contains ``YYYY<separator>MM`` at the 1-based ``position``."""
    return f"({text} RLIKE '(?s)^.{{{position - 1}}}{_YEAR_PATTERN}{separator}(?:0[1-9]|1[0-2])')"


def parse_month_end_at(text: str, position: int, separator: str) -> str:
    """Parse the month at ``position`` as a month-end date. The text must pass ``has_month_at``."""
    month_text = f"substr({text}, {position}, {6 + len(separator)})"
    return f"last_day(try_cast(overlay({month_text} PLACING '-' FROM 5 FOR {len(separator)}) AS DATE))"


def ecb_text(text: str) -> str:
    """Replace empty strings and ECB no-data codes with null."""
    return (
        f"IF(array_contains(array('', {literals(ECB_NO_DATA)}), {text}), NULL, {text})"
    )


def is_esma_no_data(text: str) -> str:
    """Check whether the text is one of the ESMA template's no-data codes."""
    return f"startswith({text}, 'ND')"


def is_esma_id_present(text: str) -> str:
    """Check that an ESMA identifier is not null, empty or a no-data code."""
    return f"({text} <> '' AND NOT {is_esma_no_data(text)})"
