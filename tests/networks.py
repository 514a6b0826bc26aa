"""Minimal stub networks for tests."""

import numpy as np

from eigenlens.operators.inference import Network


def identity_network(image_size=4, image_counter=None):
    """Build a network that returns its input as features and adds each batch's size to ``image_counter``, if given."""

    def build(_):
        def predict(tensors):
            if image_counter is not None:
                image_counter.add(len(tensors))
            return tensors

        return predict

    return Network(None, build, image_size * image_size * 3, (image_size, image_size))


def _encode_protobuf_field(field_number, value):
    """Encode an integer, string or bytes value as a protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data


def build_onnx_scaling_model(shape, factors):
    """Serialize an ONNX model that multiplies its input by ``factors``. Strings in ``shape`` are dynamic dimensions."""

    def encode_value_info(name):
        dims = b"".join(
            _encode_protobuf_field(
                1, _encode_protobuf_field(2 if isinstance(dim, str) else 1, dim)
            )
            for dim in shape
        )
        return _encode_protobuf_field(1, name) + _encode_protobuf_field(
            2,
            _encode_protobuf_field(
                1, _encode_protobuf_field(1, 1) + _encode_protobuf_field(2, dims)
            ),
        )

    dims = b"".join(_encode_protobuf_field(1, dim) for dim in factors.shape)
    initializer = (
        dims
        + _encode_protobuf_field(2, 1)
        + _encode_protobuf_field(8, "factors")
        + _encode_protobuf_field(9, factors.astype(np.float32).tobytes())
    )
    node = (
        _encode_protobuf_field(1, "in")
        + _encode_protobuf_field(1, "factors")
        + _encode_protobuf_field(2, "out")
        + _encode_protobuf_field(4, "Mul")
    )
    graph = (
        _encode_protobuf_field(1, node)
        + _encode_protobuf_field(5, initializer)
        + _encode_protobuf_field(11, encode_value_info("in"))
        + _encode_protobuf_field(12, encode_value_info("out"))
    )
    return (
        _encode_protobuf_field(1, 8)
        + _encode_protobuf_field(7, graph)
        + _encode_protobuf_field(8, _encode_protobuf_field(2, 13))
    )
