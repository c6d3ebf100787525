"""Command-line interface for listing the built-in queries and running them on a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from gaugeworks.plans import (
    configuration,
    databases,
    features,
    live,
    messages,
    monitoring,
    readings,
    scoring,
    training,
)
from gaugeworks.session import BATCH_BYTES_SETTING, build_session

_TOPICS = (
    messages,
    configuration,
    readings,
    features,
    training,
    scoring,
    monitoring,
    live,
    databases,
)

# Maps a query parameter's type annotation to the parser for its command-line option.
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_queries(
    topics: Sequence[ModuleType] = _TOPICS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in topics
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(topics: Sequence[ModuleType] = _TOPICS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing the query's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="gaugeworks", description="Run a ready-made query over a data folder."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in discover_queries(topics).items():
        summary = inspect.getdoc(query).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="the folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default its top is shown",
        )
        if query.__module__ in (live.__name__, databases.__name__):
            subparser.add_argument(
                "--batch-bytes",
                help="the most input that a stream takes at once, such as 512m",
            )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                subparser.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif parameter.annotation in _PARSERS:
                parse = _PARSERS[parameter.annotation]
                subparser.add_argument(
                    option,
                    type=parse,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, topics: Sequence[ModuleType] = _TOPICS
) -> None:
    """Parse the command-line arguments and run the selected query."""
    options = vars(build_parser(topics).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    settings = (
        {BATCH_BYTES_SETTING: batch_bytes}
        if (batch_bytes := options.pop("batch_bytes", None))
        else {}
    )
    result_df = query(
        build_session(f"gaugeworks {query.__name__}", settings), **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
