"""Strip static shapes from a serialized ONNX model so that a single-row graph can accept batches."""

from collections.abc import Iterator

# Nested ONNX protobuf field numbers leading to the shape declarations; None marks a field to drop.
# A value has a type (2), a tensor type (1) and a shape (2). A model's graph (7) lists its input (11), output (12)
# and intermediate (13) values.
_VALUE_SHAPE = {2: {1: {2: None}}}
_MODEL_SHAPES = {7: {11: _VALUE_SHAPE, 12: _VALUE_SHAPE, 13: None}}

# Protocol Buffers wire types.
_VARINT, _SIZED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


def strip_shapes(message: bytes, fields_to_strip: dict = _MODEL_SHAPES) -> bytes:
    """Remove the model's input, output and intermediate shape declarations, leaving everything else unchanged."""
    output_fields = []
    for field_number, raw_field, payload in _fields(message):
        if field_number not in fields_to_strip:
            output_fields.append(raw_field)
        elif fields_to_strip[field_number]:
            payload = strip_shapes(payload, fields_to_strip[field_number])
            output_fields.append(
                _encode_varint(field_number << 3 | _SIZED)
                + _encode_varint(len(payload))
                + payload
            )
    return b"".join(output_fields)


def _fields(message: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield the field number, full encoded bytes and payload of each field in a protobuf message."""
    end = 0
    while (start := end) < len(message):
        tag, offset = _read_varint(message, start)
        if tag & 7 == _SIZED:
            length, offset = _read_varint(message, offset)
            end = offset + length
        else:
            end = (
                _read_varint(message, offset)[1]
                if tag & 7 == _VARINT
                else offset + _FIXED_BYTES[tag & 7]
            )
        yield tag >> 3, message[start:end], message[offset:end]


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = (
        next(index for index in range(start, len(message)) if message[index] < 0x80) + 1
    )
    return (
        sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:end])
        ),
        end,
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
