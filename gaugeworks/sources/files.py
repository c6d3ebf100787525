"""Readers for directories of raw JSON: whole-file documents and JSON Lines messages."""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions import from_instant, literal, named
from gaugeworks.functions.json_values import parse_time
from gaugeworks.session import allow_duplicate_json_keys, get_batch_options
from gaugeworks.sources.dataset import create_local_df

# Strip the leading byte-order mark (BOM) that some editors write.
_TEXT_WITHOUT_BOM = r"regexp_replace(value, r'\A\x{FEFF}', '')"


def read_documents(
    spark: SparkSession, input_dir: str, pattern: str = "*.json"
) -> DataFrame:
    """Read each non-empty matching file under ``input_dir`` as one row with ``file_path`` and ``file_text``."""
    allow_duplicate_json_keys(spark)
    return _read_whole_text_files(spark, input_dir, pattern).select(
        *named(file_path=_plain("_metadata.file_path"), file_text=_TEXT_WITHOUT_BOM)
    )


def list_empty_documents(
    spark: SparkSession, input_dir: str, pattern: str = "*.json"
) -> DataFrame:
    """Return the empty files that ``read_documents`` skips, with the same schema. They appear only in file listings."""
    files_df = _read_whole_text_files(spark, input_dir, pattern)
    all_paths_df = create_local_df(
        spark, zip(files_df.inputFiles()), "uri string"
    ).select(*named(file_path=_plain("uri")))
    non_empty_df = spark.read.load(
        str(input_dir), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    empty_files_df = all_paths_df.join(
        non_empty_df.select(*named(file_path=_plain("_metadata.file_path"))),
        "file_path",
        "left_anti",
    )
    return empty_files_df.select("*", *named(file_text="''"))


def stream_json_lines(
    spark: SparkSession,
    input_dir: str,
    id_path: str | None = None,
    time_path: str | None = None,
    gateway_id: int = 0,
) -> DataFrame:
    """Read a directory of JSON Lines files as a message stream for the streaming jobs.

    Files are read line by line, and large files are split across tasks. Message IDs increase from a hash of the file
    path, so identical lines remain distinct messages. IDs have gaps at split boundaries, which depend on
    ``spark.sql.files.*`` and, unless ``minPartitionNum`` is set there, the number of cores. If the JSON path
    ``id_path`` is given, IDs are read from the payload instead, falling back to a hash of the file path and payload.

    The arrival time is read from ``time_path``, falling back to the file's modification time. ``origin`` is the file
    path.
    """
    allow_duplicate_json_keys(spark)
    lines_df = spark.readStream.options(**get_batch_options(spark)).text(str(input_dir))
    lines_df = lines_df.select(
        *named(
            payload="value",
            origin=_plain("_metadata.file_path"),
            split_start="_metadata.file_block_start",
        ),
        *named(written=from_instant("_metadata.file_modification_time")),
    )
    if id_path:
        payload_id = f"get_json_object(payload, {literal(id_path)})"
        message_id = (
            f"coalesce(try_cast({payload_id} AS bigint), xxhash64(origin, payload))"
        )
    else:
        lines_df = lines_df.withColumn(
            "place", _line_position(F.xxhash64("origin"), F.col("split_start"))
        )
        message_id = "shiftrightunsigned(xxhash64(origin), 2) + place"
    payload_time = (
        parse_time(f"get_json_object(payload, {literal(time_path)})")
        if time_path
        else "NULL"
    )
    envelope = named(
        message_id=message_id, enqueued_at=f"coalesce({payload_time}, written)"
    )
    return lines_df.select(
        *envelope, *named(gateway_id=literal(gateway_id)), "origin", "payload"
    )


def _line_position(file_hash: Column, split_start: Column) -> Column:
    """Return a monotonically increasing position per line: its split's byte offset plus its index within the split.

    Each split is read in order by one task. Every line is at least one byte long, and lines in later splits begin
    after the split's first byte, so positions from different splits of a file never collide.
    """

    @F.arrow_udf("long")
    def assign_positions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        next_positions = {}
        for file_ids, offsets in batches:
            positions = []
            for (file_id, offset), lines in groupby(
                zip(file_ids.to_numpy().tolist(), offsets.to_numpy().tolist())
            ):
                first_position = next_positions.get(
                    (file_id, offset), offset + (offset > 0)
                )
                next_positions[file_id, offset] = first_position + len(list(lines))
                positions += range(first_position, next_positions[file_id, offset])
            yield pa.array(positions, pa.int64())

    # Mark the UDF as nondeterministic so the optimizer cannot filter out lines before they are numbered.
    return assign_positions.asNondeterministic()(file_hash, split_start)


def _read_whole_text_files(
    spark: SparkSession, input_dir: str, pattern: str
) -> DataFrame:
    return spark.read.text(
        str(input_dir), wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _plain(uri: str) -> str:
    """Return a SQL expression that normalises a file URI by decoding percent escapes and reducing ``:///`` to ``:/``."""
    return f"url_decode(replace(replace({uri}, ':///', ':/'), '+', '%2B'))"
