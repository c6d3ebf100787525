"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL expression strings. The results are composable, work in
``selectExpr``, ``where`` and ``spark.sql``, and use only built-in functions. Use ``named`` to convert
them to columns.
"""

from gaugeworks.functions.aggregates import mean_squared_error, newest, r_squared
from gaugeworks.functions.names import has_name, name_key
from gaugeworks.functions.numbers import (
    finite_or_null,
    is_finite,
    is_present,
    random_integer,
)
from gaugeworks.functions.text import listed, literal, named, quoted, unused_name
from gaugeworks.functions.times import (
    add_milliseconds,
    floor_time,
    from_instant,
    millisecond_part,
    seconds,
    seconds_between,
    to_instant,
)

__all__ = [
    "add_milliseconds",
    "finite_or_null",
    "floor_time",
    "from_instant",
    "has_name",
    "is_finite",
    "is_present",
    "listed",
    "literal",
    "mean_squared_error",
    "millisecond_part",
    "name_key",
    "named",
    "newest",
    "quoted",
    "r_squared",
    "random_integer",
    "seconds",
    "seconds_between",
    "to_instant",
    "unused_name",
]
