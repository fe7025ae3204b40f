"""Regex patterns and SQL expressions for validating and parsing CSV lines.

Fields are either unquoted or double-quoted, with embedded quotes doubled. Spaces before an opening
quote are ignored and backslashes are literal. Spark's CSV reader silently repairs malformed quoting
and parses numbers and dates leniently, so each line is validated against its layout's regex first.
"""

from __future__ import annotations

from doorplate.layouts import Layout

_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_UNQUOTED_TEXT = '(?! *+")[^,]*+'
_SPACES_BEFORE_QUOTE = '(?: ++(?="))?'
_ANY_FIELD = f'(?: *+{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_PLAIN_FIELD = '(?:"[^",]*+"|[^",]*+)'
# Matches a field and its trailing comma. For quoted fields, the group captures the opening quote but not the closing one.
_NEXT_FIELD = f'{_SPACES_BEFORE_QUOTE}({_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'

_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
DATE = (
    r"(?!0000)\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
    rf"|(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
)
TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# An exponent of 100 or more, or over 200 digits before the decimal point, could overflow to infinity.
_DOUBLE = r"[+-]?(?:\d{1,200}+(?:\.\d*+)?|\.\d++)(?:[eE](?:-\d++|\+?0*\d\d?))?"


def _integer_pattern(bits: int) -> str:
    """Build a regex for optionally signed ASCII digits that fit a signed integer of the given bit width."""
    limit = str(2 ** (bits - 1))
    fewer_digits = rf"\d{{1,{len(limit) - 1}}}+"
    below_limit_patterns = [
        rf"{limit[:index]}[0-{int(digit) - 1}]\d{{{len(limit) - index - 1}}}"
        for index, digit in enumerate(limit)
        if digit != "0"
    ]
    return f"{fewer_digits}|[+-]?0*(?:{fewer_digits}|{'|'.join(below_limit_patterns)})|-0*{limit}"


VALUE_PATTERNS = {
    "smallint": _integer_pattern(16),
    "int": _integer_pattern(32),
    "bigint": _integer_pattern(64),
    "double": _DOUBLE,
    "date": DATE,
    "time": TIME,
}


def matches_sql(column: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the entire value matches a regex."""
    return rf"{column} RLIKE r'\A(?:{pattern})\z'"


def valid_csv_pattern(num_fields: int | None = None) -> str:
    """Build a regex for well-formed CSV lines, optionally requiring exactly ``num_fields`` fields."""
    quantifier = "*" if num_fields is None else f"{{{num_fields - 1}}}"
    return f"{_ANY_FIELD}(?:,{_ANY_FIELD}){quantifier}+"


def layout_pattern(layout: Layout) -> str:
    """Build a regex for lines matching the layout, where each field is empty or valid for its type."""

    def field_pattern(data_type: str) -> str:
        if data_type == "string":
            return _ANY_FIELD
        value_pattern = VALUE_PATTERNS[data_type]
        return f'(?>(?:|{value_pattern}| *+"(?:{value_pattern})?")(?![^,]))'

    return ",".join(field_pattern(field.kind) for field in layout.fields)


def is_valid_csv_sql(num_fields: int | None = None) -> str:
    return matches_sql("line", valid_csv_pattern(num_fields))


def fits_sql(layout: Layout) -> str:
    return matches_sql("line", layout_pattern(layout))


def parse_record_sql(layout: Layout) -> str:
    """Build SQL that parses ``line`` into a typed struct. The line must match the layout."""
    next_field = rf'\G{_SPACES_BEFORE_QUOTE}((?:{_QUOTED_TEXT}"|{_UNQUOTED_TEXT}),?)'
    unpadded_line = f"""IF(contains(line, ' "'), regexp_replace(line, r'{next_field}', '$1'), line)"""
    options = (
        """map('escape', '"', 'charToEscapeQuoteEscaping', '"', 'mode', 'FAILFAST')"""
    )
    return f"from_csv({unpadded_line}, '{layout.schema}', {options})"


def split_fields_sql() -> str:
    """Build SQL that splits a well-formed ``line`` into strings. A plain comma split handles nearly all lines."""
    is_plain = matches_sql("line", f"{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+")
    next_field = rf"\G{_NEXT_FIELD}"
    unquoted = (
        """IF(startswith(text, '"'), replace(substr(text, 2), '""', '"'), text)"""
    )
    return (
        f"""IF({is_plain}, split(replace(line, '"'), ','), """
        f"transform(regexp_extract_all(line || ',', r'{next_field}', 1), text -> {unquoted}))"
    )


def cast_field_sql(position: int, sql_type: str = "string") -> str:
    """Build SQL that casts an element of the ``fields`` array to ``sql_type``. Empty fields become null."""
    return f"cast(nullif(get(fields, {position}), '') AS {sql_type})"
