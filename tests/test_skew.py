"""Tests that skew-handling operators return exact results and distribute hot keys across partitions."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugeworks.operators.loading import compute_covering_ranges, stage_with_ids
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.operators.ordered import number_rows, with_preceding_aggregates
from gaugeworks.operators.quantiles import QUARTILES, exact_quantiles
from gaugeworks.session import with_settings
from gaugeworks.sources.dataset import create_local_df
from gaugeworks.sources.tables import Table
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def many_partitions(spark):
    """Simulate a cluster shuffle by using many partitions and disabling AQE coalescing."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, conf_overrides):
        yield


@pytest.fixture
def lopsided(spark):
    """Return skewed rows with a constant timestamp: a third share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS k"
    return spark.range(0, 30_000, 1, 4).selectExpr("id", key_expr, "0 AS t")


def get_largest_partition_fraction(df, column):
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(column))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates_match_python_reference(spark):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 3 + list("abc")
    sort_values = ["", "é", "Z", "z"]
    rows = [
        (rng.choice(keys), rng.choice(sort_values), i, rng.choice([None] * 60 + [i]))
        for i in range(3000)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), *row[1:3])), key=lambda row: row[0]
    ):
        preceding_values = []
        for row in group:
            expected.append(
                (*row, max(preceding_values, default=None), sum(preceding_values))
            )
            preceding_values += [] if row[3] is None else [row[3]]
    df = create_local_df(spark, rows, "k string, t string, id int, v int")
    assert_same_rows(
        with_preceding_aggregates(
            df, ["k"], ["t", "id"], greatest={"top": "v"}, total={"sum": "v"}
        ),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_distribute_hot_and_null_keys(lopsided):
    assert (
        get_largest_partition_fraction(
            with_preceding_aggregates(lopsided, ["k"], ["t", "id"], total={"n": "1"}),
            "n",
        )
        < 0.1
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_with_balanced_partitions(lopsided):
    numbered_df = number_rows(
        lopsided.selectExpr("-id AS place"), ["place"], "number", first=101
    )
    assert sorted(collect_rows(numbered_df)) == [
        (101 + i, i - 29_999) for i in range(30_000)
    ]
    assert get_largest_partition_fraction(numbered_df, "number") < 0.1


def test_stage_with_ids_assigns_consecutive_ids(spark):
    staged_df, next_id = stage_with_ids(
        spark.range(0, 100, 1, 10).filter("id NOT BETWEEN 0 AND 34").toDF("n"), 7
    )
    assert (
        sorted(collect_rows(staged_df)) == [(7 + i, 35 + i) for i in range(65)]
        and next_id == 72
    )
    assert stage_with_ids(spark.range(0).toDF("n"), 7)[1] == 7


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    df = (
        spark.range(0, 60_000, 1, 2)
        .toDF("n")
        .mapInArrow(fail_first_attempt, "n bigint")
    )
    assert sorted(collect_rows(stage_with_ids(df, 1)[0])) == [
        (n + 1, n) for n in range(60_000)
    ]
    assert LookupTable(df, ["n"], row_count="count(*)").figures["row_count"] == 60_000
    table = Table(spark, tmp_path / "t", "n bigint").append_once(df, "load")
    assert sorted(collect_rows(table.read())) == [(n,) for n in range(60_000)]


@pytest.mark.usefixtures("many_partitions", "no_broadcast")
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, lopsided):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("1", 2), ("1", 3), (None, 4)], "k string, v int"
    )
    lookup = LookupTable(lookup_df, ["k"])
    joined_df = lookup.join(lopsided)
    assert not lookup.fits_broadcast
    assert_same_rows(joined_df, collect_rows(lopsided.join(lookup_df, "k", "left")))
    assert get_largest_partition_fraction(joined_df, "v") < 0.1


@pytest.mark.usefixtures("many_partitions", "no_broadcast")
def test_join_with_precomputed_counts_distributes_hot_and_null_keys(spark, lopsided):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("1", 2), (None, 3)], "k string, v int"
    )
    joined_df = LookupTable(lookup_df, ["k"]).join(
        lopsided, counts=lopsided.groupBy("k").count().toDF("k", "row_count")
    )
    assert_same_rows(joined_df, collect_rows(lopsided.join(lookup_df, "k", "left")))
    assert get_largest_partition_fraction(joined_df, "v") < 0.1


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_preserves_columns_colliding_with_internal_names(spark):
    fact_df = spark.range(100).selectExpr(
        "id % 2 AS k", "id AS _salt", "'a' AS _key_hash", "'b' AS _SALTS"
    )
    lookup_df = spark.range(2).selectExpr("id AS k", "'c' AS _salt_")
    assert_same_rows(
        LookupTable(lookup_df, ["k"]).join(fact_df),
        [(n % 2, n, "a", "b", "c") for n in range(100)],
    )


def test_covering_ranges_isolate_outlier_id(spark):
    ids_df = spark.range(10**9, 10**9 + 5000).union(spark.range(7, 8))
    assert compute_covering_ranges(ids_df, "id") == [(7, 7), (10**9, 10**9 + 4999)]
    assert compute_covering_ranges(spark.range(0), "id") == []


def test_broadcast_check_uses_uncompressed_size(spark):
    assert LookupTable(spark.range(1000), ["id"]).fits_broadcast
    compressible_df = spark.range(1000).selectExpr(
        "id", "array(struct(repeat('x', 70000))) AS v"
    )
    assert not LookupTable(compressible_df, ["id"]).fits_broadcast


@pytest.mark.parametrize(
    "cell_rows", [1_000_000, 10], ids=["two scans", "cells divided further"]
)
def test_exact_quantiles_match_numpy(spark, cell_rows):
    rng = np.random.default_rng(2)
    groups = {
        "textbook": [1.0, 2.0, 4.0, 100.0],
        "single": [-3.0],
        "constant": [7.0] * 500,
        "mostly zero": [0.0, -0.0] * 200 + [1.0] * 30,
        "far from zero": (1e12 + rng.normal(size=3001)).tolist(),
        "all magnitudes": (
            rng.choice([-1, 1], 1000) * 10.0 ** rng.uniform(-300, 300, 1000)
        ).tolist(),
        "tied": rng.integers(-3, 4, 998).astype(float).tolist(),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, np.nan, np.inf]
    ]
    probabilities = QUARTILES | {"least": 0, "p95": 0.95, "greatest": 1}
    df = create_local_df(
        spark, [*rows, ("no finite value", None)], "k string, v double"
    )
    expected = [
        (name, len(values), *np.quantile(values, [*probabilities.values()]))
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["k"], "v", probabilities, cell_rows),
        expected,
        tolerance=1e-15,
    )
