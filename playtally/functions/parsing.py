"""Strict parsers for uploaded text. Malformed values become null instead of being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

_DATETIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(?:\.[0-9]{1,6})?"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long values.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

_STRING_MARKER = "~"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_text(
    text: Column, data_type: str, fractional_seconds: bool = False
) -> Column:
    """Parse `text` as `data_type`. Timestamps with a zone offset are rejected because the cast would drop it."""
    if data_type == "bigint":
        # The cast is strict except that it trims whitespace, so only the first and last characters need checking.
        text = when(
            text.substr(1, 1).between("+", "9") & text.substr(-1, 1).between("0", "9"),
            text,
        )
    elif data_type == "timestamp_ntz":
        text = regexp_extract(
            text,
            rf"\A({_DATETIME_PATTERN}{_FRACTION_PATTERN if fractional_seconds else ''})Z?\z",
            1,
        )
    return text.try_cast(data_type)


def split_csv_line(line: Column, width: int | None = None) -> Column:
    """Split a CSV line into raw fields. Return null if any is malformed or the count differs from a given `width`."""
    quantifier = "*+" if width is None else f"{{{width - 1}}}"
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){quantifier}\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})")),
    )


def csv_text(field: Column) -> Column:
    """Unquote a field from `split_csv_line`. An unquoted empty field becomes null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def parse_csv_field(field: Column, data_type: str) -> Column:
    """Unquote a field from `split_csv_line` and parse it as `data_type`. An empty field becomes null."""
    return when(field != '""', parse_text(csv_text(field), data_type))


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into an array of (`key`, `value`) tokens, in reverse order.

    Return null unless `text` is exactly one complete object. On its own, `from_json` does not distinguish the
    string "1" from the number 1 and ignores anything after the first value. So every string is prefixed with a
    marker, and the text is parsed inside an array that must end in an unmarked sentinel, which no input can forge.
    """
    marked_text = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    parsed = from_json(
        concat(lit("["), marked_text, lit(',{"":0}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_members(objects: Column) -> Column:
        return when(
            map_contains_key(get(objects, 1), ""), reverse(map_entries(get(objects, 0)))
        )

    return transform(array(parsed), extract_members)[0]


def get_json_member(members: Column, name: str) -> Column:
    """Look up `name` in the output of `parse_json_members`. Return its last occurrence in the JSON, or null."""
    return get(
        members, (array_position(members["key"], _STRING_MARKER + name) - 1).cast("int")
    )


def parse_json_string(token: Column) -> Column:
    """Return the text of a key or string token, or null for any other token."""
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2)))


def parse_json_value(token: Column, data_type: str) -> Column:
    """Parse a token as `data_type`. Numeric types require JSON numbers; text and timestamps require JSON strings."""
    return parse_text(
        token if data_type in ("bigint", "double") else parse_json_string(token),
        data_type,
    )


def json_type(token: Column) -> Column:
    """Return the JSON type of a token: null, string, object, array, boolean or number."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )
