"""SQL expression builders for strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` is too permissive for Bronze validation: it ignores anything after the
first value, and it returns an object as text when the schema expects a string. These helpers detect
both cases without leaving the JVM. Ambiguous strings are prefixed with a marker, the document is
parsed with every leaf as a string, and each leaf is then cast to its declared type.
"""

from __future__ import annotations

from pyspark.sql.types import DataType

from lastro.schemas import BIGINT, DATE, DOUBLE, TEXT, TIMESTAMP

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unparsed'
)"""

# Matches the opening quote of a string whose first character, literal or escaped, is {, [ or the ~ marker.
_QUOTE_TO_MARK = r'"(?=[{\[~]|\\u00(?:7[bBeE]|5[bB]))(?<!\\")'

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    BIGINT: r"-?\d+",
    DOUBLE: r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP: rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?",
}


def mark_strings_sql(text: str) -> str:
    """Prefix a ``~`` marker to each JSON string that looks like an object or an array.

    After marking, a value read as text starts with a bracket only if it is an actual object or
    array. Valid JSON stays valid and invalid JSON stays invalid.
    """
    return f"""regexp_replace({text}, r'{_QUOTE_TO_MARK}', '"~')"""


def unmark_string_sql(value: str) -> str:
    return f"IF(startswith({value}, '~'), substr({value}, 2), {value})"


def parse_root_sql(text: str, root_ddl: str) -> str:
    """Parse a document into a struct whose ``object`` field holds the root, if the root is a JSON object.

    Any other root is wrapped in a key that the schema ignores, so ``unparsed`` is set only by a
    syntax error or a field type mismatch. String fields accept any value.
    """
    key = rf"""IF(startswith({text}, '{{') OR {text} RLIKE r'\A[ \t\r\n]+\{{', '"object"', '"skipped"')"""
    return f"from_json(concat('{{', {key}, ':', {text}, '}}'), 'object {root_ddl}, unparsed string', {_STRICT_JSON_OPTIONS})"


def is_single_json_value_sql(text: str, root: str) -> str:
    """Check that the text is exactly one strict JSON value, given its parsed root. The result is never null.

    Only a single value parses both as an object member and as the sole element of an array.
    """
    return f"({root}.unparsed IS NULL AND json_array_length(concat('[', {text}, ']')) <=> 1)"


def parse_array_sql(value: str, element_ddl: str) -> str:
    """Parse an array of objects. Yields null if the value is not an array or contains a scalar or nested array."""
    return f"IF(startswith({value}, '['), from_json({value}, 'array<{element_ddl}>'), NULL)"


def cast_value_sql(value: str, data_type: DataType) -> str:
    """Cast a field read as text from a marked document to ``data_type``. Yields null if the value is invalid."""
    if data_type == TEXT:
        return f"IF(startswith({value}, '{{') OR startswith({value}, '['), NULL, {unmark_string_sql(value)})"
    is_valid = rf"{value} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
    if data_type == TIMESTAMP:
        has_timezone = f"endswith({value}, 'Z') OR substr({value}, -6, 1) IN ('+', '-')"
        return f"IF({is_valid}, try_cast(IF({has_timezone}, {value}, {value} || 'Z') AS timestamp_ltz), NULL)"
    cast_expr = f"try_cast({value} AS {data_type.simpleString()})"
    if data_type == DOUBLE:
        is_valid += f" AND abs({cast_expr}) < double('Infinity')"
    return f"IF({is_valid}, {cast_expr}, NULL)"


def _member_sql(value: str, key: str) -> str:
    return f"from_json({value}, 'struct<`~{key}`: string>').`~{key}`"


def string_marked_elements_sql(text: str, array_name: str, paths: list[str]) -> str:
    """Parse an array from a valid document, keeping only the top-level key of each dotted path in its elements.

    Every string is marked here, including keys, to distinguish strings from numbers and booleans.
    """
    marked = rf"""regexp_replace({text}, r'"((?:[^"\\]++|\\.)*+)"', '"~$1"')"""
    fields_ddl = ", ".join(
        dict.fromkeys(f"`~{path.split('.')[0]}`: string" for path in paths)
    )
    return parse_array_sql(_member_sql(marked, array_name), f"struct<{fields_ddl}>")


def string_at_sql(element: str, path: str) -> str:
    """Extract the string at a dotted path of a fully marked element. Yields null if missing or not a string."""
    first_key, *nested_keys = path.split(".")
    value = f"{element}.`~{first_key}`"
    for key in nested_keys:
        value = f"IF(startswith({value}, '{{'), {_member_sql(value, key)}, NULL)"
    return f"IF(startswith({value}, '~'), substr({value}, 2), NULL)"


def is_flat_sql(text: str) -> str:
    """Check that the text is enclosed in braces with no nested brackets, so it holds at most one flat object."""
    body = f"substr(binary({text}), 2, octet_length({text}) - 2)"
    has_brackets = " OR ".join(
        f"contains(string({body}), '{bracket}')" for bracket in "{}["
    )
    return f"(startswith({text}, '{{') AND endswith({text}, '}}') AND NOT ({has_brackets}))"


def parse_members_sql(text: str, field_names: list[str]) -> str:
    """Parse an object into a struct of the given string fields plus ``unparsed``, which is set if parsing fails."""
    return f"from_json({text}, '{', '.join(f'{name} string' for name in [*field_names, 'unparsed'])}', {_STRICT_JSON_OPTIONS})"
