"""What one task does with one batch: a network's forward pass and its gradients.

Tensors are named ``LAYER.ROLE``. A dense layer holds ``weight`` [outputs, inputs] and ``bias``;
a norm layer holds ``weight``, ``bias`` and the running ``mean`` and ``var``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1

# Rows are scored in pieces of this size, whose activations stay in the processor's cache.
SCORING_BATCH_SIZE = 512

Tensors = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """A stack of ReLU layers that ends in one log-odds value.

    With ``embedding`` above zero it is a DeepFM: the inputs are first mapped to one vector per
    field, every hidden layer is batch-normalised, and the output layer also sees the sum of the
    fields' pairwise dot products. ``first_order`` adds DeepFM's ``linear`` layer to the log-odds;
    without it that layer is stored but unused.
    """

    name: str
    hidden: tuple[int, ...]
    embedding: int = 0
    first_order: bool = False

    def __post_init__(self) -> None:
        if not self.hidden or (self.first_order and not self.embedding):
            raise ValueError(
                "a network needs a hidden layer, and first_order needs an embedding"
            )

    @property
    def input_layers(self) -> tuple[str, ...]:
        return ("embed", "linear") if self.embedding else ("dense1",)

    @property
    def depths(self) -> range:
        return range(1, len(self.hidden) + 1)

    def shapes(self, inputs: int) -> dict[str, tuple[int, ...]]:
        """Every tensor of the network by name, in the order in which a state holds them."""
        dense, norms, width = {}, {}, inputs
        if self.embedding:
            width = inputs * self.embedding
            dense = {"linear": (1, inputs), "embed": (width, inputs)}
        for depth, size in zip(self.depths, self.hidden):
            dense[f"dense{depth}"], width = (size, width), size
            if self.embedding:
                for role in ("weight", "bias", "mean", "var"):
                    norms[f"norm{depth}.{role}"] = (size,)
        dense["out"] = (1, width + bool(self.embedding))
        weights = {f"{layer}.weight": shape for layer, shape in dense.items()}
        biases = {f"{layer}.bias": shape[:1] for layer, shape in dense.items()}
        return weights | biases | norms


MLP = Architecture("mlp", hidden=(64, 32))
DEEPFM = Architecture("deepfm", hidden=(128, 64, 32), embedding=16)


def init_tensors(
    architecture: Architecture, inputs: int, rng: np.random.Generator
) -> Tensors:
    """Dense layers start uniform within 1/sqrt(fan-in), norm layers as the identity."""
    shapes, tensors = architecture.shapes(inputs), {}
    for name, shape in shapes.items():
        layer, role = name.split(".")
        if layer.startswith("norm"):
            values = np.full(shape, role in ("weight", "var"))
        else:
            values = rng.uniform(-1, 1, shape) / np.sqrt(shapes[f"{layer}.weight"][1])
        tensors[name] = values.astype(np.float32)
    return tensors


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def dense(tensors: Tensors, layer: str, x: np.ndarray) -> np.ndarray:
    return x @ tensors[f"{layer}.weight"].T + tensors[f"{layer}.bias"]


class Embedding:
    """DeepFM's field vectors for one batch, held implicitly.

    They are linear in the inputs, and so is the layer that reads them. Multiplying the weights
    with each other first gives the same results without ever forming the wide per-row vectors.
    """

    def __init__(self, tensors: Tensors, x: np.ndarray):
        self.tensors = tensors
        self.x = np.column_stack([x, np.ones(len(x), x.dtype)])
        self.own = np.column_stack([tensors["embed.weight"], tensors["embed.bias"]])
        fields = self.own.reshape(x.shape[1], -1)
        self.others = (fields.sum(axis=0) - fields).reshape(self.own.shape)

    def pairwise_term(self) -> np.ndarray:
        """The sum of the dot products of all pairs of fields, a quadratic form of the inputs."""
        return np.einsum("ri,ri->r", self.x @ (self.own.T @ self.others), self.x) / 2

    def first_layer(self) -> np.ndarray:
        return (
            self.x @ (self.tensors["dense1.weight"] @ self.own).T
            + self.tensors["dense1.bias"]
        )

    def gradients(self, layer_slope: np.ndarray, pairwise_slope: np.ndarray) -> Tensors:
        """The gradients of both layers, from the loss's slope at the two outputs above."""
        by_input = layer_slope.T @ self.x
        own = self.tensors["dense1.weight"].T @ by_input
        own += self.others @ ((self.x.T * pairwise_slope) @ self.x)
        return {
            "dense1.weight": by_input @ self.own.T,
            "dense1.bias": layer_slope.sum(axis=0),
            "embed.weight": own[:, :-1],
            "embed.bias": own[:, -1],
        }


def apply_in_batches(
    per_row: Callable[[np.ndarray], np.ndarray], x: np.ndarray
) -> np.ndarray:
    """Apply a function to the rows in pieces of one fixed size, the last one being padded.

    Matrix products round differently at a ragged edge. Without the padding, equal rows could get
    scores that differ in the last bit and would no longer tie.
    """
    padded = np.pad(x, ((0, -len(x) % SCORING_BATCH_SIZE), (0, 0)))
    pieces = padded.reshape(-1, SCORING_BATCH_SIZE, x.shape[1])
    return np.concatenate([per_row(piece) for piece in pieces])[: len(x)]


def probabilities(
    architecture: Architecture, tensors: Tensors, x: np.ndarray
) -> np.ndarray:
    """Click probabilities. The layers work in the precision of ``x``."""
    tensors = {name: tensor.astype(x.dtype) for name, tensor in tensors.items()}
    return sigmoid(
        apply_in_batches(partial(log_odds, architecture, tensors), x).astype(np.float64)
    )


def log_odds(architecture: Architecture, tensors: Tensors, x: np.ndarray) -> np.ndarray:
    """The forward pass used for scoring: stored norm statistics and no dropout."""
    hidden = x
    embedding = Embedding(tensors, x) if architecture.embedding else None
    for depth in architecture.depths:
        hidden = _hidden_forward(tensors, depth, hidden, embedding)
        if embedding:
            norm = f"norm{depth}"
            gain = tensors[f"{norm}.weight"] / np.sqrt(
                tensors[f"{norm}.var"] + NORM_EPSILON
            )
            hidden = (hidden - tensors[f"{norm}.mean"]) * gain + tensors[f"{norm}.bias"]
    if embedding:
        hidden = np.column_stack([embedding.pairwise_term(), hidden])
    return _output_logits(architecture, tensors, x, hidden)


class FoldedNetwork:
    """``probabilities`` in double precision, for scoring the same rows many times.

    The embedding and each norm layer are linear, so they are multiplied into the next layer once.
    """

    def __init__(self, architecture: Architecture, tensors: Tensors):
        tensors = {name: tensor.astype(np.float64) for name, tensor in tensors.items()}
        names = [*(f"dense{depth}" for depth in architecture.depths), "out"]
        weights = [tensors[f"{name}.weight"] for name in names]
        biases = [tensors[f"{name}.bias"] for name in names]
        self.quadratic = None
        if architecture.embedding:
            fields = Embedding(tensors, tensors["embed.weight"][:0])
            form = fields.own.T @ fields.others * (weights[-1][0, 0] / 2)
            self.quadratic = form[:-1, :-1].copy()
            self.linear = form[-1, :-1] + form[:-1, -1]
            weights[-1], biases[-1] = weights[-1][:, 1:], biases[-1] + form[-1, -1]
            first = weights[0] @ fields.own
            weights[0], biases[0] = first[:, :-1], biases[0] + first[:, -1]
            for depth in architecture.depths:
                norm = f"norm{depth}"
                gain = tensors[f"{norm}.weight"] / np.sqrt(
                    tensors[f"{norm}.var"] + NORM_EPSILON
                )
                shift = tensors[f"{norm}.bias"] - tensors[f"{norm}.mean"] * gain
                biases[depth] = biases[depth] + weights[depth] @ shift
                weights[depth] = weights[depth] * gain
        if architecture.first_order:
            self.linear += tensors["linear.weight"][0]
            biases[-1] += tensors["linear.bias"]
        self.layers = [(weight.T.copy(), bias) for weight, bias in zip(weights, biases)]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(apply_in_batches(self._log_odds, x))

    def _log_odds(self, x: np.ndarray) -> np.ndarray:
        hidden = x
        for depth, (weight, bias) in enumerate(self.layers, start=1):
            hidden = hidden @ weight
            hidden += bias
            if depth < len(self.layers):
                np.maximum(hidden, 0, out=hidden)
        if self.quadratic is None:
            return hidden[:, 0]
        return hidden[:, 0] + np.einsum("ri,ri->r", x @ self.quadratic + self.linear, x)


def loss_and_gradients(
    architecture: Architecture,
    tensors: Tensors,
    x: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> tuple[float, Tensors]:
    """One training batch: its mean cross entropy and the gradient of every tensor it uses.

    The running statistics of the norm layers are updated in place.
    """
    hidden = x
    embedding = Embedding(tensors, x) if architecture.embedding else None
    trace = {}
    for depth in architecture.depths:
        below, normalised = hidden, None
        hidden = _hidden_forward(tensors, depth, below, embedding)
        active = hidden > 0
        if embedding:
            hidden, normalised = _batch_norm_forward(tensors, f"norm{depth}", hidden)
        kept = (rng.random(hidden.shape, np.float32) >= dropout) / x.dtype.type(
            1 - dropout
        )
        hidden = hidden * kept
        trace[depth] = (below, active, normalised, kept)
    if embedding:
        hidden = np.column_stack([embedding.pairwise_term(), hidden])
    z = _output_logits(architecture, tensors, x, hidden)

    gradients: Tensors = {}

    def through_dense(layer: str, below: np.ndarray, slope: np.ndarray) -> np.ndarray:
        gradients[f"{layer}.weight"] = slope.T @ below
        gradients[f"{layer}.bias"] = slope.sum(axis=0)
        return slope @ tensors[f"{layer}.weight"]

    error = ((sigmoid(z) - labels) / len(x))[:, None]
    if architecture.first_order:
        through_dense("linear", x, error)
    slope = through_dense("out", hidden, error)
    if embedding:
        pairwise_slope, slope = slope[:, 0], slope[:, 1:]
    for depth in reversed(architecture.depths):
        below, active, normalised, kept = trace[depth]
        slope = slope * kept
        if embedding:
            slope = _batch_norm_backward(
                tensors, gradients, f"norm{depth}", *normalised, slope
            )
        if embedding and depth == 1:
            gradients |= embedding.gradients(slope * active, pairwise_slope)
        else:
            slope = through_dense(f"dense{depth}", below, slope * active)
    return float(np.mean(np.logaddexp(0, z) - labels * z)), gradients


def _hidden_forward(tensors, depth, below, embedding):
    if embedding and depth == 1:
        return np.maximum(embedding.first_layer(), 0)
    return np.maximum(dense(tensors, f"dense{depth}", below), 0)


def _output_logits(architecture, tensors, x, hidden):
    z = dense(tensors, "out", hidden)[:, 0]
    return z + dense(tensors, "linear", x)[:, 0] if architecture.first_order else z


def _batch_norm_forward(tensors, layer, hidden):
    rows = len(hidden)
    mean = hidden.mean(axis=0)
    variance = hidden.var(axis=0)
    if rows > 1:
        for role, seen in (("mean", mean), ("var", variance * rows / (rows - 1))):
            tensors[f"{layer}.{role}"] += NORM_MOMENTUM * (
                seen - tensors[f"{layer}.{role}"]
            )
    deviation = np.sqrt(variance + NORM_EPSILON)
    unit = (hidden - mean) / deviation
    return unit * tensors[f"{layer}.weight"] + tensors[f"{layer}.bias"], (
        unit,
        deviation,
    )


def _batch_norm_backward(tensors, gradients, layer, unit, deviation, slope):
    gain_slope = gradients[f"{layer}.weight"] = (slope * unit).sum(axis=0)
    shift_slope = gradients[f"{layer}.bias"] = slope.sum(axis=0)
    centred = slope - (shift_slope + unit * gain_slope) / len(slope)
    return centred * (tensors[f"{layer}.weight"] / deviation)
