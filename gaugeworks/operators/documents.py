"""Parse schemaless JSON in batch and streaming DataFrames."""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import literal, named, quoted
from gaugeworks.functions.json_values import (
    json_string,
    json_type,
    json_string_or_boolean,
    quote_numbers,
)

_END_SENTINEL = f"end{secrets.token_hex(6)}"


class JsonDocuments:
    """A JSON string column, parsed once per row and queried through SQL expressions over ``rows``.

    Spark's parser ignores trailing content after the first value. To detect it, each document is wrapped in an
    array with a random sentinel that producers cannot predict. The sentinel is the second element only if the
    document is exactly one JSON value. For duplicate keys, see ``session.allow_duplicate_json_keys``.
    """

    def __init__(self, rows: DataFrame, column: str):
        json_expr = quoted(column)
        wrapped_expr = f"""concat('[', {json_expr}, ',{{"{_END_SENTINEL}":{{}}}}]')"""
        self.rows = rows.select("*", *named(_parsed=f"try_parse_json({wrapped_expr})"))
        self.is_valid = f"(try_variant_get(_parsed, '$[1].{_END_SENTINEL}', 'struct<>') IS NOT NULL)"
        self.is_blank = (
            rf"({json_expr} IS NULL OR {json_expr} RLIKE r'\A[ \t\r\n]*+\z')"
        )
        self.is_array = (
            "(try_variant_get(_parsed, '$[0]', 'array<struct<>>') IS NOT NULL)"
        )

    def get(self, data_type: str, path: str = "$") -> str:
        """Build an expression that extracts the value at a JSON path as ``data_type``.

        It evaluates to null if the document is invalid or has no such value at that path.
        """
        wrapped_path = literal("$[0]" + path.removeprefix("$"))
        return f"if({self.is_valid}, try_variant_get(_parsed, {wrapped_path}, {literal(data_type)}), NULL)"

    @staticmethod
    def respelled(value_exprs: Sequence[str], json_expr: str) -> str:
        """Build an expression that reparses ``json_expr`` with its numbers quoted, or is null if not needed.

        Extracting a member as a string serializes objects and arrays, and normalises numbers such as ``1.50``,
        ``1e3`` and ``-0``. A second parse recovers the original representation, and runs only when one of
        ``value_exprs`` starts like a number, object or array.
        """
        needs_reparse = rf"""concat_ws('"', '', {", ".join(value_exprs)}) RLIKE r'"(?:[-0-9{{\[]|Infinity)'"""
        return f"if({needs_reparse}, try_parse_json({quote_numbers(json_expr)}), NULL)"


def with_path_values(
    rows: DataFrame, column: str, paths: Mapping[str, str]
) -> DataFrame:
    """Add a string column per JSON path, such as ``$[0].Value.Status``. Missing and non-scalar values are null.

    Strings are unescaped; numbers and booleans keep their original representation.
    """
    documents = JsonDocuments(rows, column)
    value_exprs = {
        name: f"if(_respelled IS NULL, {quoted(name)}, {json_string_or_boolean(f'try_variant_get(_respelled, {literal(path)})')})"
        for name, path in paths.items()
    }
    return (
        documents.rows.select(
            "*",
            *named(
                **{name: documents.get("string", path) for name, path in paths.items()}
            ),
        )
        .select(
            "*",
            *named(
                _respelled=documents.respelled(
                    [quoted(name) for name in paths], quoted(column)
                )
            ),
        )
        .select(*map(quoted, rows.columns), *named(**value_exprs))
    )


def explode_members(rows: DataFrame, column: str) -> DataFrame:
    """Explode a JSON column into one row per top-level object member or array element, dropping the column."""
    documents = JsonDocuments(rows, column)
    other_cols = [quoted(name) for name in rows.columns if name != column]
    elements = f"transform({documents.get('array<variant>')}, (element, place) -> struct(string(place), element))"
    members = f"coalesce({documents.get('map<string, variant>')}, map_from_entries({elements}))"
    children = "coalesce(map_values(try_cast(member AS map<string, variant>)), try_cast(member AS array<variant>))"
    # VARIANT rounds numbers that are very long or have an exponent. Reparse those documents with every number as a
    # sentinel-prefixed string, then unquote the numbers when serializing each member.
    needs_reparse = (
        f"{quoted(column)} RLIKE '[0-9][eE]|[0-9.]{{38}}' AND {documents.is_valid}"
    )
    reparse_expr = f"if({needs_reparse}, try_parse_json({quote_numbers(quoted(column), _END_SENTINEL)}), NULL)"
    reparsed_member = """coalesce(
        try_element_at(try_cast(_spelled AS map<string, variant>), member_name),
        get(try_cast(_spelled AS array<variant>), try_cast(member_name AS int)))"""
    lossless_json = f"""regexp_replace(to_json({reparsed_member}), '"{_END_SENTINEL}([^"]*+)"', '$1')"""
    parsed_df = documents.rows.select("*", *named(_spelled=reparse_expr))
    return parsed_df.selectExpr(
        *other_cols, "_spelled", f"explode({members}) AS (member_name, member)"
    ).select(
        *other_cols,
        "member_name",
        *named(
            member_type=json_type("member"),
            string_value=json_string("member"),
            child_count=f"array_size({children})",
            member_json=f"coalesce({lossless_json}, to_json(member))",
        ),
    )
