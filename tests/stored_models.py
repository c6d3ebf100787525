"""Builders for minimal serialised test models in the linear and ONNX formats."""

import json
import struct
from collections.abc import Mapping

FLOAT32, INT64, FLOAT64 = 1, 7, 11


def make_linear_model_bytes(weights: Mapping[str, float], **overrides) -> bytes:
    """Serialise a linear model with median 1 and scale 2 per feature and intercept 10, unless set in ``overrides``."""
    num_features = len(weights)
    model = {
        "features": [*weights],
        "medians": [1] * num_features,
        "scales": [2.0] * num_features,
        "weights": [*weights.values()],
    }
    return json.dumps(model | {"intercept": 10} | overrides).encode()


def make_onnx_sum_graph(
    input_types: Mapping[str, int],
    batched: bool,
    offset: float = 0.0,
    output: str = "variable1",
    mixes_rows: bool = False,
) -> bytes:
    """Build an ONNX graph that computes ``offset`` plus the weighted sum of its inputs, with weights 1, 2, and so on.

    With ``mixes_rows``, it also adds the batch total to each row, which doubles the result for a single-row batch.
    """
    batch_dim = _encode_field(2, "rows") if batched else _encode_field(1, 1)
    shape = _encode_field(1, batch_dim) + _encode_field(1, _encode_field(1, 1))

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_field(1, name) + _encode_field(
            2,
            _encode_field(1, _encode_field(1, element_type) + _encode_field(2, shape)),
        )

    def encode_node(
        op_type: str,
        input_names: list[str],
        output_name: str,
        cast_to: int | None = None,
    ) -> bytes:
        attribute = (
            _encode_field(
                5,
                _encode_field(1, "to")
                + _encode_field(3, cast_to)
                + _encode_field(20, 2),
            )
            if cast_to
            else b""
        )
        return (
            b"".join(_encode_field(1, name) for name in input_names)
            + _encode_field(2, output_name)
            + _encode_field(4, op_type)
            + attribute
        )

    nodes, sum_name = [], "offset"
    for index, name in enumerate(input_types):
        nodes.append(encode_node("Cast", [name], f"{name}_double", FLOAT64))
        for repeat in range(index + 1):
            nodes.append(
                encode_node(
                    "Add",
                    [sum_name, f"{name}_double"],
                    sum_name := f"{name}_sum{repeat}",
                )
            )
    if mixes_rows:
        nodes += encode_node("ReduceSum", [sum_name], "of_all_rows"), encode_node(
            "Add", [sum_name, "of_all_rows"], sum_name := "mixed"
        )
    nodes.append(encode_node("Cast", [sum_name], output, FLOAT32))

    initializer = (
        _encode_field(1, 1)
        + _encode_field(2, FLOAT64)
        + _encode_field(8, "offset")
        + _encode_field(9, struct.pack("<d", offset))
    )
    graph = (
        b"".join(_encode_field(1, node) for node in nodes)
        + _encode_field(2, "sum")
        + _encode_field(5, initializer)
    )
    graph += b"".join(
        _encode_field(11, encode_value_info(*spec)) for spec in input_types.items()
    ) + _encode_field(12, encode_value_info(output, FLOAT32))
    return (
        _encode_field(1, 6)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 11))
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode one field of a Protocol Buffers message."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
