"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.sources.dataset import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "node",
    "row",
    "size",
    "shard",
    "spans",
    "toxic",
    "score",
    "grade",
    "label",
    "n_hit",
    "threshold",
    "found",
    "_row",
    "_fields",
    "_slot",
    "_owner",
    "_salt",
    "_key_hash",
    "_digest",
    "draw",
    "odd.name",
)


def make_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long texts, unusual characters and duplicates."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, "one", "en", "b"),
        (5, make_text(5, 60), "en", "b"),
        (5, make_text(5, 60), "en", "b"),
        (None, make_text(6, 60), "de", None),
        (-7, "ÄB\u00a0c İstanbul 😀 \0 ß\u2028x 123", "tr", "é"),
        (8, make_text(8, 450_000), "en", "c"),
        (9, "12 34 !?", "en", "c"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return create_local_df(
        spark, [(*row, *[None] * (4 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def load(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as plain tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
