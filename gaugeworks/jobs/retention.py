"""Retention for day-partitioned tables: archive expired partitions and compact small files.

Each rewrite has two phases. First, the new files and a journal of the files they supersede are staged in hidden
folders. The commit then publishes the new files and moves the old ones out; a later run resumes an interrupted
commit. Nothing is deleted: superseded files are kept in the table's hidden ``_superseded`` folder.
"""

import math
from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks import filesystem
from gaugeworks.functions import literal, named
from gaugeworks.operators.lookup import row_hash
from gaugeworks.session import with_settings
from gaugeworks.sources.dataset import create_local_df
from gaugeworks.sources.tables import Table

TARGET_BYTES = 128 << 20
REPORT_SCHEMA = "tier string, day string, rows_before bigint, files_before bigint, rows_after bigint, files_after bigint"

# Spark sorts each task's rows by output partition before writing, which uses about 10x their on-disk size in memory.
# Tasks that open fewer files than this limit skip the sort.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def apply_retention(
    live: Table, archive: Table, cutoff: date, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Archive live partitions older than ``cutoff``, compact both tables, and return a per-partition report.

    Both tables are partitioned ``by_day``; rows with a null timestamp stay in the live table. A partition is compacted
    into files of about ``target_bytes`` if its average file size is below half of that. Rerunning after a failure at
    any point or after further appends never loses or duplicates rows.
    """
    tiers = {"live": live.ensure(), "archive": archive.ensure()}
    for source, target in ((live, archive), (live, live), (archive, archive)):
        _commit_compaction(source, target)
    before = _collect_partition_stats(tiers)
    _compact_partitions(
        live,
        archive,
        [day for day in live.partitions() if _is_before(day, cutoff)],
        target_bytes,
    )
    for table in tiers.values():
        file_sizes = {day: table.file_sizes(day).values() for day in table.partitions()}
        fragmented = [
            day
            for day, sizes in file_sizes.items()
            if len(sizes) > math.ceil(2 * sum(sizes) / target_bytes)
        ]
        _compact_partitions(table, table, fragmented, target_bytes)
    after = _collect_partition_stats(tiers)
    report_rows = [
        (*key, *before.get(key, (0, 0)), *after.get(key, (0, 0)))
        for key in sorted(before | after)
    ]
    return create_local_df(live.spark, report_rows, REPORT_SCHEMA)


def _is_before(day: str, cutoff: date) -> bool:
    """Return whether a day partition precedes ``cutoff``.

    Years after 9999 (prefixed with ``+``) and the ``none`` partition for null timestamps never do.
    """
    return day < cutoff.isoformat() and not day.startswith("+")


def _collect_partition_stats(
    tiers: dict[str, Table],
) -> dict[tuple[str, str], tuple[int, int]]:
    """Return row and file counts keyed by (tier, day)."""
    return {
        (tier, day): (row_count, len(table.file_sizes(day)))
        for tier, table in tiers.items()
        for day, row_count in table.read()
        .groupBy(*named(day=table.partitioning))
        .count()
        .collect()
    }


def _compact_partitions(
    source: Table, target: Table, days: Collection[str], target_bytes: int
) -> None:
    """Replace ``source`` partitions with files of about ``target_bytes`` in ``target``, which may be the same table."""
    spark = source.spark
    file_sizes = {day: sizes for day in days if (sizes := source.file_sizes(day))}
    if not file_sizes:
        return
    file_names = [name for sizes in file_sizes.values() for name in sizes]
    file_counts = {
        day: math.ceil(sum(sizes.values()) / target_bytes)
        for day, sizes in file_sizes.items()
    }
    repartitioned_df = _repartition_by_file_count(
        source.read_files(file_names), source.partitioning, file_counts
    )

    journal_path, staging_path = _get_compaction_paths(source, target)
    staging_table = Table(
        spark, staging_path, target.schema, target.partitioning, target.file_format
    )
    with with_settings(spark, _UNSORTED_WRITE_CONF):
        staging_table.replace(repartitioned_df)
    create_local_df(spark, zip(file_names), "name string").coalesce(1).write.parquet(
        journal_path, mode="overwrite"
    )
    filesystem.touch(spark, f"{journal_path}/_ready")
    _commit_compaction(source, target)


def _repartition_by_file_count(
    df: DataFrame, partition_expr: str, file_counts: Mapping[str, int]
) -> DataFrame:
    """Assign each day one Spark partition per output file, and distribute its rows across them by hash."""
    offsets = accumulate(file_counts.values(), initial=0)
    entries = (
        f"{literal(day)}, array({offset}, {count})"
        for (day, count), offset in zip(file_counts.items(), offsets)
    )
    id_range = f"map({', '.join(entries)})[{partition_expr}]"
    return df.repartitionById(
        sum(file_counts.values()),
        F.expr(f"int({id_range}[0] + pmod({row_hash(df)}, {id_range}[1]))"),
    )


def _commit_compaction(source: Table, target: Table) -> None:
    spark, (journal_path, staging_path) = source.spark, _get_compaction_paths(
        source, target
    )
    if filesystem.exists(spark, f"{journal_path}/_ready") and not filesystem.exists(
        spark, f"{journal_path}/_done"
    ):
        filesystem.move_data_files(spark, staging_path, target.path)
        superseded_files = (
            row.name for row in spark.read.parquet(journal_path).collect()
        )
        remaining_files = [
            name
            for name in superseded_files
            if filesystem.exists(spark, f"{source.path}/{name}")
        ]
        filesystem.move_files(
            spark, source.path, f"{source.path}/_superseded", remaining_files
        )
        filesystem.touch(spark, f"{journal_path}/_done")


def _get_compaction_paths(source: Table, target: Table) -> tuple[str, str]:
    """Return the paths of the journal of superseded files and the staging folder for new files."""
    operation = "compaction" if source is target else "archiving"
    return (
        f"{source.path}/_loads/{operation}-journal",
        f"{target.path}/_loads/{operation}",
    )
