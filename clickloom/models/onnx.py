"""ONNX export of neural network models for serving outside Spark.

The graph maps ``features`` [batch, inputs] to ``probability`` [batch, 1] in single precision. It
expects preprocessed features, so it must be deployed with the preprocessor's JSON.
Exporting requires no ONNX package; inference requires ``onnxruntime``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.models import shards
from clickloom.models.network import NetworkModel

INPUT, OUTPUT = "features", "probability"
IR_VERSION, OPSET = 7, 12

# The field numbers and type codes from onnx.proto needed for a feed-forward graph.
MODEL_FIELDS = {"ir_version": 1, "producer_name": 2, "graph": 7, "opset_import": 8}
OPERATOR_SET_FIELDS = {"version": 2}
GRAPH_FIELDS = {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12}
NODE_FIELDS = {"input": 1, "output": 2, "op_type": 4, "attribute": 5}
ATTRIBUTE_FIELDS = {"name": 1, "i": 3, "ints": 8, "type": 20}
TENSOR_FIELDS = {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9}
VALUE_INFO_FIELDS = {"name": 1, "type": 2}
TYPE_FIELDS = {"tensor_type": 1}
TENSOR_TYPE_FIELDS = {"elem_type": 1, "shape": 2}
SHAPE_FIELDS = {"dim": 1}
DIMENSION_FIELDS = {"dim_value": 1, "dim_param": 2}
DATA_TYPES = {"<f4": 1, "<i8": 7}
INT_ATTRIBUTE, INTS_ATTRIBUTE = 2, 7


def to_onnx(model: NetworkModel) -> bytes:
    """Serialise the network's inference graph to ONNX, with its tensors as initializers."""
    model.require_fitted()
    architecture = model.architecture
    input_dim = len(model.layout.features)
    nodes, initializers = [], []

    def add_initializer(name: str, values, dtype: str = "<f4") -> str:
        data = np.asarray(values, dtype)
        shape = list(data.shape)
        data_type = DATA_TYPES[dtype]
        initializers.append(
            _encode_message(
                TENSOR_FIELDS,
                dims=shape,
                data_type=data_type,
                name=name,
                raw_data=data.tobytes(),
            )
        )
        return name

    def add_node(
        op_type: str, *input_names: str, output: str | None = None, **attrs
    ) -> str:
        output_name = output or f"{op_type}_{len(nodes)}"
        encoded_attrs = [
            _encode_attribute(name, value) for name, value in attrs.items()
        ]
        nodes.append(
            _encode_message(
                NODE_FIELDS,
                input=list(input_names),
                output=output_name,
                op_type=op_type,
                attribute=encoded_attrs,
            )
        )
        return output_name

    def add_layer(
        op_type: str, name: str, input_name: str, params: tuple[str, ...], **attrs
    ) -> str:
        tensor_names = [
            add_initializer(f"{name}.{param}", model.tensors[f"{name}.{param}"])
            for param in params
        ]
        return add_node(op_type, input_name, *tensor_names, **attrs)

    def add_dense(name: str, input_name: str) -> str:
        return add_layer("Gemm", name, input_name, ("weight", "bias"), transB=1)

    hidden = embedded = add_dense("embed", INPUT) if architecture.embedding else INPUT
    for depth in architecture.depths:
        hidden = add_node("Relu", add_dense(f"dense{depth}", hidden))
        if architecture.embedding:
            params = ("weight", "bias", "mean", "var")
            hidden = add_layer("BatchNormalization", f"norm{depth}", hidden, params)
    if architecture.embedding:
        shape = add_initializer(
            "field_shape", [-1, input_dim, architecture.embedding], "<i8"
        )
        field_sum = add_node(
            "ReduceSum", add_node("Reshape", embedded, shape), axes=[1], keepdims=0
        )
        squared_norms = [
            add_node("ReduceSumSquare", name, axes=[1])
            for name in (field_sum, embedded)
        ]
        pairwise = add_node(
            "Mul", add_node("Sub", *squared_norms), add_initializer("half", 0.5)
        )
        hidden = add_node("Concat", pairwise, hidden, axis=1)
    logits = add_dense("out", hidden)
    if architecture.first_order:
        logits = add_node("Add", logits, add_dense("linear", INPUT))
    add_node("Sigmoid", logits, output=OUTPUT)

    graph_io = {
        "input": _encode_value_info(INPUT, input_dim),
        "output": _encode_value_info(OUTPUT, 1),
    }
    return _encode_message(
        MODEL_FIELDS,
        ir_version=IR_VERSION,
        producer_name="clickloom",
        graph=_encode_message(
            GRAPH_FIELDS,
            node=nodes,
            name=architecture.name,
            initializer=initializers,
            **graph_io,
        ),
        opset_import=_encode_message(OPERATOR_SET_FIELDS, version=OPSET),
    )


def onnx_probability(model_bytes: bytes, features_col: str) -> Column:
    """Run an ONNX click model with ``onnxruntime`` on a column from ``Preprocessor.vectors``."""

    @F.arrow_udf("double")
    def served_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_bytes, options, ["CPUExecutionProvider"]
        )
        input_name = session.get_inputs()[0].name
        for vectors in batches:
            scores = session.run(
                None, {input_name: shards.as_matrix(vectors).astype(np.float32)}
            )[0]
            yield pa.array(scores.ravel().astype(np.float64))

    return served_probability(features_col)


def _encode_attribute(name: str, value: int | list[int]) -> bytes:
    if isinstance(value, list):
        return _encode_message(
            ATTRIBUTE_FIELDS, name=name, ints=value, type=INTS_ATTRIBUTE
        )
    return _encode_message(ATTRIBUTE_FIELDS, name=name, i=value, type=INT_ATTRIBUTE)


def _encode_value_info(name: str, width: int) -> bytes:
    dims = [
        _encode_message(DIMENSION_FIELDS, dim_param="batch"),
        _encode_message(DIMENSION_FIELDS, dim_value=width),
    ]
    tensor_type = _encode_message(
        TENSOR_TYPE_FIELDS,
        elem_type=DATA_TYPES["<f4"],
        shape=_encode_message(SHAPE_FIELDS, dim=dims),
    )
    return _encode_message(
        VALUE_INFO_FIELDS,
        name=name,
        type=_encode_message(TYPE_FIELDS, tensor_type=tensor_type),
    )


def _encode_message(field_numbers: dict[str, int], **fields) -> bytes:
    """Encode non-negative integers, strings and bytes as protobuf; lists become repeated fields."""
    encoded = bytearray()
    for name, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_numbers[name] << 3) + _encode_varint(
                    value
                )
            else:
                payload = value.encode() if isinstance(value, str) else value
                encoded += (
                    _encode_varint(field_numbers[name] << 3 | 2)
                    + _encode_varint(len(payload))
                    + payload
                )
    return bytes(encoded)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
