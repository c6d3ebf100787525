"""Match messages to routing rules by origin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import literal, named, quoted
from gaugeworks.operators.lookup import LookupTable

_MAX_INLINE_RULES = 32


def route_messages(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per message and matching rule, with ``route_name`` and ``destination`` (null if unmatched).

    An ``origin_pattern`` ending in ``*`` is a prefix match; any other pattern must match the origin exactly.
    Small rule sets are inlined as expressions to avoid a shuffle.
    """
    rule_rows = rules.select("origin_pattern", "route_name", "destination").take(
        _MAX_INLINE_RULES + 1
    )
    if len(rule_rows) > _MAX_INLINE_RULES:
        return _route_by_join(messages, rules)
    routes = ", ".join(
        f"if({_origin_match_expr(pattern)}, ({literal(name)}, {literal(dest)}), NULL)"
        for pattern, name, dest in rule_rows
    )
    routes = f"cast(array({routes}) AS array<struct<route_name: string, destination: string>>)"
    return messages.selectExpr(
        *map(quoted, messages.columns), f"inline_outer(array_compact({routes}))"
    )


def _origin_match_expr(pattern: str | None) -> str:
    is_wildcard = pattern and pattern.endswith("*")
    return (
        f"startswith(origin, {literal(pattern[:-1])})"
        if is_wildcard
        else f"origin = {literal(pattern)}"
    )


def _route_by_join(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Match distinct origins to rules with an equi-join on their prefixes, which scales to large rule sets."""
    is_wildcard = "endswith(origin_pattern, '*')"
    prefix = f"if({is_wildcard}, left(origin_pattern, length(origin_pattern) - 1), origin_pattern)"
    prefixes_df = rules.select(
        "route_name", "destination", *named(is_open=is_wildcard, stem=prefix)
    )
    prefix_lengths = prefixes_df.agg(F.expr("collect_set(length(stem))")).scalar()
    routes_df = (
        messages.select("origin")
        .distinct()
        .withColumn("stem_lengths", prefix_lengths)
        .select("origin", *named(stem_length="explode(stem_lengths)"))
        .filter("stem_length <= length(origin)")
        .select("origin", *named(stem="left(origin, stem_length)"))
        .join(prefixes_df, "stem")
        .filter("is_open OR stem = origin")
        .select("origin", "route_name", "destination")
    )
    return LookupTable(routes_df, ["origin"]).join(messages)
