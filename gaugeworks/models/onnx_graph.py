"""Run ONNX inference on NumPy columns within a Spark task."""

from collections.abc import Callable, Collection, Mapping

import numpy as np

from gaugeworks.models.onnx_shapes import strip_shapes

# Name of the prediction output, and the supported input types.
OUTPUT_NAME = "variable1"
INPUT_TYPES = {
    "tensor(double)": np.float64,
    "tensor(float)": np.float32,
    "tensor(int64)": np.int64,
}

_TRIAL_ROWS = 24


class Graph:
    """A loaded ONNX graph with one input per feature, each of shape [1, 1] or [rows, 1]."""

    def __init__(self, session):
        self._session = session
        self.input_types = {
            node_arg.name: INPUT_TYPES.get(node_arg.type)
            for node_arg in session.get_inputs()
        }
        self.one_row_only = any(
            node_arg.shape[:1] == [1] for node_arg in session.get_inputs()
        )

    def predict(self, columns: Mapping[str, np.ndarray], row_count: int) -> np.ndarray:
        """Return one prediction per row.

        Inputs are bound by name and must be finite. Values for integer inputs are truncated toward zero.
        """
        inputs = {
            name: columns[name].astype(dtype).reshape(-1, 1)
            for name, dtype in self.input_types.items()
        }
        if self.one_row_only and row_count > 1:
            return self._run_row_by_row(inputs, row_count)
        return self._session.run([OUTPUT_NAME], inputs)[0].reshape(row_count)

    def _run_row_by_row(
        self, inputs: Mapping[str, np.ndarray], row_count: int
    ) -> np.ndarray:
        """Score rows through one reusable I/O binding, which is several times faster than a ``run`` per row."""
        records = np.empty(
            row_count, np.dtype(list(self.input_types.items()), align=True)
        )
        for name, values in inputs.items():
            records[name] = values[:, 0]
        row_buffer = records[:1].copy()
        (output,) = self._session.run(
            [OUTPUT_NAME], {name: values[:1] for name, values in inputs.items()}
        )

        binding = self._session.io_binding()
        for name, dtype in self.input_types.items():
            binding.bind_input(
                name, "cpu", 0, dtype, (1, 1), row_buffer[name].ctypes.data
            )
        binding.bind_output(
            OUTPUT_NAME, "cpu", 0, output.dtype, output.shape, output.ctypes.data
        )

        predictions = np.empty(row_count)
        raw_dtype = np.dtype((np.void, records.itemsize))
        buffer_view = row_buffer.view(raw_dtype)
        for index, values in enumerate(records.view(raw_dtype)):
            buffer_view[0] = values
            self._session.run_with_iobinding(binding)
            predictions[index] = output.item()
        return predictions


def load_graph(model_data: bytes | None, features: Collection[str]) -> Graph | None:
    """Load an ONNX graph, or return None if it fails to load or run, or needs inputs outside ``features``.

    A graph exported with a batch size of 1 has its shapes stripped to allow batching, provided that its
    predictions on sample rows stay identical.
    """
    graph = _open(model_data, features)
    if graph is None or not graph.one_row_only:
        return graph
    rng = np.random.default_rng(0)
    sample = {
        name: rng.normal(size=_TRIAL_ROWS) * 10.0 ** rng.integers(-1, 4, _TRIAL_ROWS)
        for name in features
    }

    def matches_original(batched: Graph) -> bool:
        return np.array_equal(
            *(model.predict(sample, _TRIAL_ROWS) for model in (batched, graph)),
            equal_nan=True
        )

    return _open(strip_shapes(bytes(model_data)), features, matches_original) or graph


def _open(
    model_data: bytes | None,
    features: Collection[str],
    is_valid: Callable[[Graph], bool] = bool,
) -> Graph | None:
    import onnxruntime

    if not model_data:
        return None
    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    options.log_severity_level = 4
    try:
        graph = Graph(
            onnxruntime.InferenceSession(
                bytes(model_data), options, providers=["CPUExecutionProvider"]
            )
        )
        if not all(
            name in features and dtype for name, dtype in graph.input_types.items()
        ):
            return None
        graph.predict(dict.fromkeys(features, np.ones(1)), 1)
        return graph if is_valid(graph) else None
    except MemoryError:
        raise
    except Exception:
        # ONNX Runtime's exception types have no more specific common base class.
        return None
