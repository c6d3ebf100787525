"""Strict parsers for values in loosely typed JSON. Invalid values become null."""

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_DIGITS = r"\A[0-9]++\z"
_ISO_TIME = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
# Captures the text before the next number outside a string, then the number itself. Assumes valid JSON.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def json_type(value: str) -> str:
    """Return the JSON type of a variant: null, string, number, boolean, array or object."""
    type_map = (
        "map('VOI', 'null', 'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', "
        "'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object')"
    )
    return f"{type_map}[substring(schema_of_variant({value}), 1, 3)]"


def json_string(value: str) -> str:
    """Return a variant's unescaped text if it is a JSON string."""
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def json_string_or_boolean(value: str) -> str:
    """Cast a variant to string if it is a JSON string or boolean."""
    return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), string({value}), NULL)"


def json_boolean(value: str) -> str:
    """Cast a variant to boolean if it is a JSON boolean."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def json_integer(value: str) -> str:
    """Cast a variant to bigint if it is a JSON integer or a string of digits."""
    is_integer = f"schema_of_variant({value}) = 'BIGINT' OR {json_string(value)} RLIKE r'{_DIGITS}'"
    return f"if({is_integer}, try_cast({value} AS bigint), NULL)"


def quote_numbers(document: str, prefix: str = "") -> str:
    """Quote each number in a valid JSON document verbatim, prepending an alphanumeric ``prefix`` inside the quotes."""
    return f"""regexp_replace({document}, r'{_NEXT_NUMBER}', '$1"{prefix}$2"')"""


def parse_number(text: str) -> str:
    """Parse a string in JSON number syntax as a finite double."""
    number = f"try_cast({text} AS double)"
    return rf"if(abs({number}) < double('inf') AND {text} RLIKE r'\A{NUMBER_PATTERN}\z', {number}, NULL)"


def parse_time(text: str) -> str:
    """Parse ISO 8601 as a UTC ``timestamp_ntz``, truncated to microseconds. Assume UTC if there is no offset."""
    local_time = f"try_cast(regexp_extract({text}, r'{_ISO_TIME}', 1) AS timestamp_ntz)"
    offset_minutes = f"(try_cast(substring({text}, -5, 2) AS int) * 60 + try_cast(substring({text}, -2, 2) AS int))"
    return f"""CASE substring({text}, -6, 1)
        WHEN '+' THEN {local_time} - {offset_minutes} * INTERVAL '1' MINUTE
        WHEN '-' THEN {local_time} + {offset_minutes} * INTERVAL '1' MINUTE
        ELSE {local_time}
    END"""
