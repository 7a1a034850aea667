"""Parse JSON and text into typed values. Malformed input yields null instead of raising.

Spark's casts trim spaces and accept forms such as ``NaN``, ``1d`` or a timestamp without a time zone, so each parser
first validates the text against a regex.

The parsers accept and return Spark SQL expressions, for use in ``selectExpr``. Staging applies them to dozens of
fields, and building that from ``Column`` objects takes thousands of JVM calls for every job and micro-batch.
"""

from __future__ import annotations

INTEGER_PATTERN = r"^[+-]?\d+\z"
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,2})?\z"
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
TIMESTAMP_PATTERN = (
    rf"^{_DATE_HOUR_MINUTE_PATTERN}:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)
TIMESTAMP_NO_SECONDS_PATTERN = (
    rf"^({_DATE_HOUR_MINUTE_PATTERN})({_UTC_OFFSET_PATTERN})\z"
)
HHMM_PATTERN = r"^(?:[01]\d|2[0-3])[0-5]\d\z"

# Frequency values indicating that the service does not run in the period.
NO_SERVICE_PLACEHOLDERS = ("", "-", "00-00")

STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1F]++|\\.)*+'
# Unambiguous because no non-string JSON value starts with this letter.
STRING_MARKER = "s"
STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"


def parse_json_strict(text: str, ddl_type: str) -> str:
    """Parse ``text`` as exactly one JSON value of ``ddl_type``, yielding null for anything else.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input. To detect both, the
    text is wrapped as the first member of an object that must have exactly two. Both keys are derived from a hash of
    the text, so input that closes the wrapper early cannot forge them.
    """
    hash_key = f"string(xxhash64({text}))"
    wrapped = f"""concat('{{"docs":{{"', {hash_key}, '":', {text}, ',"', {hash_key}, '.":null}}}}')"""
    options = f"map({STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'misfit')"
    parsed = f"from_json({wrapped}, 'docs map<string, {ddl_type}>, misfit string', {options})"
    is_valid = f"found.misfit IS NULL AND map_keys(found.docs) = array({hash_key}, {hash_key} || '.')"
    return f"map_values(get(filter(array({parsed}), found -> {is_valid}), 0).docs)[0]"


def mark_strings(text: str) -> str:
    """Prefix every JSON string, including object keys, with ``STRING_MARKER``.

    A value parsed as a string loses its quotes; the marker still distinguishes ``"1"`` from ``1``.
    """
    return f"""regexp_replace({text}, r'"({STRING_CONTENT_PATTERN})"', '"{STRING_MARKER}$1"')"""


def unmark_strings(value: str) -> str:
    """Restore the JSON of a value that was parsed as a string from the output of :func:`mark_strings`."""
    quoted = f"to_json(array(substr({value}, 2)))"
    return f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, '{STRING_MARKER}') THEN substr({quoted}, 2, length({quoted}) - 2)
        ELSE regexp_replace({value}, r'"{STRING_MARKER}({STRING_CONTENT_PATTERN})"', '"$1"')
    END"""


def parse_json_permissive(text: str, ddl_type: str) -> str:
    """Parse a JSON object as ``ddl_type``, yielding null for fields that do not match the schema."""
    return f"from_json({text}, '{ddl_type}', map({STRICT_JSON_OPTIONS}))"


def string_struct_ddl(*fields: str) -> str:
    """Build the DDL for a struct of string fields, which accept both quoted and unquoted JSON values."""
    return "struct<" + ", ".join(f"{field}: string" for field in fields) + ">"


def to_integer(text: str, ddl_type: str = "int") -> str:
    return (
        f"if({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS {ddl_type}), NULL)"
    )


def to_number(text: str, ddl_type: str = "double") -> str:
    return f"if({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS {ddl_type}), NULL)"


def to_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp that ends in a UTC offset or ``Z``."""
    no_seconds_pattern = f"r'{TIMESTAMP_NO_SECONDS_PATTERN}'"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{TIMESTAMP_PATTERN}' THEN {text}
        WHEN {text} RLIKE {no_seconds_pattern} THEN regexp_replace({text}, {no_seconds_pattern}, '$1:00$2')
    END AS timestamp_ltz)"""


def to_clock_minutes(text: str) -> str:
    """Parse ``HHMM`` into minutes after midnight."""
    return f"if({text} RLIKE r'{HHMM_PATTERN}', int(left({text}, 2)) * 60 + int(right({text}, 2)), NULL)"


def null_if_in(text: str, *placeholders: str) -> str:
    literals = ", ".join(f"'{placeholder}'" for placeholder in placeholders)
    return f"if({text} IN ({literals}), NULL, {text})"


def split_frequency_range(text: str) -> tuple[str, str]:
    """Return the first two dash-separated parts of a range such as ``06-11``. Missing parts are empty strings."""
    return f"split_part({text}, '-', 1)", f"split_part({text}, '-', 2)"


def parse_frequency_bounds(text: str) -> tuple[str, str]:
    """Parse the minimum and maximum headway in minutes. A single number sets both; bounds are never reordered."""
    low, high = split_frequency_range(null_if_in(text, *NO_SERVICE_PLACEHOLDERS))
    return to_integer(low), to_integer(f"if({high} = '', {low}, {high})")
