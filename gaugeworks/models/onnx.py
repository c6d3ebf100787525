"""The ``onnx`` model format: inference on Arrow batches with user-supplied graphs.

Rows reference their graph by its content hash in the ``graph_id`` column; the graph bytes are never copied per row.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gaugeworks.functions import named, quoted
from gaugeworks.models.onnx_graph import Graph, load_graph
from gaugeworks.operators.lookup import SALT_COLUMN, LookupTable
from gaugeworks.workspace import stage

# The ``graph_id`` of a stored model; null for other formats.
GRAPH_ID_EXPR = "if(model_format = 'onnx', sha2(model_data, 256), NULL)"

# Maximum number of loaded graphs cached per task.
_GRAPH_CACHE_SIZE = 512


def graph_inputs(graph_expr: str, features: Sequence[str]) -> Column:
    """Return the input names of the graph in the binary ``graph_expr``, in declared order; null if it is invalid."""

    @F.arrow_udf("array<string>")
    def input_names(serialised_graphs: pa.Array) -> pa.Array:
        graphs = (
            load_graph(graph_bytes, features)
            for graph_bytes in serialised_graphs.to_pylist()
        )
        return pa.array(
            [graph and list(graph.input_types) for graph in graphs],
            pa.list_(pa.string()),
        )

    return input_names(F.expr(graph_expr))


class Graphs:
    """Deduplicated ONNX graphs from stored models, used to score rows by ``graph_id``.

    Graphs are broadcast if they are few and small. Otherwise, rows and graphs are co-partitioned with a shuffle.
    """

    def __init__(self, models: DataFrame, features: Sequence[str]):
        onnx_df = models.filter(
            "model_format = 'onnx' AND model_data IS NOT NULL"
        ).select("model_format", "model_data")
        graphs_df = onnx_df.distinct().select(
            *named(graph_id=GRAPH_ID_EXPR, _graph="model_data")
        )
        self._features = features
        self._lookup = LookupTable(graphs_df, ["graph_id"], graph_count="count(*)")
        self._shared = None
        if (
            self._lookup.fits_broadcast
            and 0 < self._lookup.figures["graph_count"] <= _GRAPH_CACHE_SIZE
        ):
            self._shared = models.sparkSession.sparkContext.broadcast(
                dict(self._lookup.rows.collect())
            )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction from each row's graph. Rows with a null ``graph_id`` never leave the JVM."""
        if self._lookup.is_empty:
            return _with_null_prediction(df, output_col)
        if self._shared:
            scored_df = _predict_with_broadcast(
                df.filter("graph_id IS NOT NULL"),
                self._shared,
                self._features,
                output_col,
            )
        else:
            df = stage(df)
            scored_df = _predict_with_shuffle(
                df.filter("graph_id IS NOT NULL"),
                self._lookup,
                self._features,
                output_col,
            )
        return scored_df.unionByName(
            _with_null_prediction(df.filter("graph_id IS NULL"), output_col)
        )

    def inputs(self) -> DataFrame:
        """Return the ``input_names`` for each ``graph_id``, with null for invalid graphs."""
        return self._lookup.rows.select(
            "graph_id", graph_inputs("_graph", self._features).alias("input_names")
        )


def predict_with_graph(
    df: DataFrame, graph_bytes: bytes | None, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add predictions from a single graph to all rows."""
    broadcast_graphs = df.sparkSession.sparkContext.broadcast({"": graph_bytes})
    return _predict_with_broadcast(
        df.select("*", *named(graph_id="''")), broadcast_graphs, features, output_col
    ).drop("graph_id")


def _predict_with_broadcast(
    df: DataFrame, broadcast_graphs: Broadcast, features: Sequence[str], output_col: str
) -> DataFrame:
    """Score rows with broadcast graphs, avoiding a shuffle. Only the graph id and features are sent to Python."""

    @F.arrow_udf("double")
    def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        get_graph = lru_cache(_GRAPH_CACHE_SIZE)(
            lambda graph_id: load_graph(broadcast_graphs.value.get(graph_id), features)
        )
        for graph_ids, *columns in batches:
            yield _predict_batch(graph_ids, dict(zip(features, columns)), get_graph)

    return df.withColumn(
        output_col,
        predict("graph_id", *(F.expr(f"double({quoted(name)})") for name in features)),
    )


def _predict_with_shuffle(
    df: DataFrame, graph_lookup: LookupTable, features: Sequence[str], output_col: str
) -> DataFrame:
    """Co-partition graphs and rows, salting skewed keys, then sort each graph before its rows and score in one pass."""
    salted_df, replicated_graphs_df = graph_lookup.salt(df)
    input_cols = df.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph_bytes_by_id: dict[str, bytes] = {}
        get_graph = lru_cache(1)(
            lambda graph_id: load_graph(graph_bytes_by_id.get(graph_id), features)
        )
        for batch in batches:
            graph_rows = batch.filter(batch["_graph"].is_valid())
            # Only the last graph of the previous batch can have rows in this one.
            graph_bytes_by_id = dict(list(graph_bytes_by_id.items())[-1:])
            graph_bytes_by_id.update(
                zip(
                    graph_rows["graph_id"].to_pylist(), graph_rows["_graph"].to_pylist()
                )
            )
            data_rows = batch.filter(batch["_graph"].is_null()).select(input_cols)
            columns = {
                name: data_rows[name].cast(pa.float64(), safe=False)
                for name in features
            }
            yield data_rows.append_column(
                output_col, _predict_batch(data_rows["graph_id"], columns, get_graph)
            )

    fields = [StructField(field.name, field.dataType) for field in df.schema]
    return (
        salted_df.unionByName(replicated_graphs_df, allowMissingColumns=True)
        .repartition("graph_id", SALT_COLUMN)
        .sortWithinPartitions("graph_id", F.isnull("_graph"))
        .mapInArrow(
            predict, StructType([*fields, StructField(output_col, DoubleType())])
        )
    )


def _predict_batch(
    graph_ids: pa.Array,
    columns: Mapping[str, pa.Array],
    get_graph: Callable[[str], Graph | None],
) -> pa.Array:
    """Score each row in a batch with its own graph. Return null where the graph is invalid or an input is not finite."""
    values = {
        name: column.to_numpy(zero_copy_only=False) for name, column in columns.items()
    }
    predictions = np.zeros(len(graph_ids))
    null_mask = np.ones(len(graph_ids), dtype=bool)
    encoded = graph_ids.dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()
    for code, graph_id in enumerate(encoded.dictionary.to_pylist()):
        graph = get_graph(graph_id)
        if graph is None:
            continue
        indices = np.flatnonzero(codes == code)
        for name in graph.input_types:
            indices = indices[np.isfinite(values[name][indices])]
        if len(indices):
            predictions[indices] = graph.predict(
                {name: values[name][indices] for name in graph.input_types},
                len(indices),
            )
            null_mask[indices] = False
    return pa.array(predictions, mask=null_mask)


def _with_null_prediction(df: DataFrame, output_col: str) -> DataFrame:
    return df.select("*", *named(**{output_col: "double(NULL)"}))
