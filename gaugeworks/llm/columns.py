"""Helpers for applying Arrow UDFs to a text column while all other columns stay in the JVM."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeworks.functions import quoted, unused_name

_CHUNK_BYTES = 2 << 20


def text_of(name: str) -> Column:
    """Return a text column that is safe to decode: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.expr(f"make_valid_utf8(coalesce(string({quoted(name)}), ''))")


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a few megabytes without splitting any text, keeping memory use independent of batch size."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    # Idle Python workers stay alive, and each worker's Arrow memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def build_struct_column(
    compute_fn: Callable[..., Mapping[str, Sequence]], schema: str, *inputs: Column
) -> Column:
    """Build a struct column by applying ``compute_fn`` to chunks of the inputs in an Arrow UDF.

    ``compute_fn`` receives one list per input column, with the texts first, and returns one sequence per field.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    @F.arrow_udf(struct_type)
    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunk_slices(columns[0]):
            values = compute_fn(*(column[chunk].to_pylist() for column in columns))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # The UDF is deterministic. The flag only prevents the optimizer from duplicating the call in a downstream filter.
    return compute_in_chunks.asNondeterministic()(*inputs)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    name = unused_name(df, "_fields")
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)
