"""Forward pass, backpropagation and optimizer for the severity network, run on a block of rows in a Spark task.

A network is a list of ``(kernel, bias)`` layers: any number of gated layers, one ReLU layer and a softmax
output. A gated layer is an LSTM run for a single time step. Its initial state is zero, so only the input,
candidate and output gates have an effect, and each kernel here contains just those three, concatenated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Layers = list[tuple[np.ndarray, np.ndarray]]

# Rows scored per block. Small enough to fit in the CPU cache.
BLOCK_ROWS = 256

# Standard Adam hyperparameters: beta1, beta2 and epsilon.
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-7


def probabilities(layers: Layers, features: np.ndarray) -> np.ndarray:
    """Return class probabilities for each row of ``features``, or NaN for rows that overflow.

    Each row is multiplied separately, so its result is bitwise identical regardless of its position in the batch.
    """
    result = np.empty((len(features), len(layers[-1][1])))
    with np.errstate(all="ignore"):
        for start in range(0, len(features), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            result[block] = _forward(layers, features[block], product=_rowwise_matmul)[
                0
            ]
    return result


def compute_gradient(
    layers: Layers,
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    masks: list[np.ndarray] | None = None,
) -> np.ndarray:
    """Return the gradient of the weighted mean cross-entropy, in the same layout as :func:`flatten`."""
    delta, inputs, gates = _forward(layers, features, masks)
    delta[np.arange(len(labels)), labels] -= 1
    delta *= (weights / len(labels))[:, None]

    grads = []
    for depth in reversed(range(len(layers))):
        if depth < len(gates):
            input_gate, candidate, output_gate, cell = gates[depth]
            delta = delta * masks[depth] if masks else delta
            candidate_grad = delta * output_gate * (1 - cell * cell) * input_gate
            delta = np.hstack(
                [
                    candidate_grad * candidate * (1 - input_gate),
                    candidate_grad * (1 - candidate * candidate),
                    delta * cell * output_gate * (1 - output_gate),
                ]
            )
        elif depth == len(gates):
            delta = delta * (inputs[depth + 1] > 0)
        grads += [delta.sum(axis=0), (inputs[depth].T @ delta).ravel()]
        delta = delta @ layers[depth][0].T
    return np.concatenate(grads[::-1])


def run_adam_steps(
    layers: Layers,
    features: np.ndarray,
    labels: np.ndarray,
    class_weights: np.ndarray,
    *,
    batches: list[np.ndarray],
    learning_rate: float,
    dropout: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one Adam step per batch of row indices and return the updated flat parameter vector."""
    parameters = flatten(layers).astype(np.float32)
    layer_views = unflatten(parameters, layers)
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    features = features.astype(np.float32)
    class_weights = class_weights.astype(np.float32)
    gated_widths = [len(bias) // 3 for _, bias in layers[:-2]]

    for step, batch in enumerate(batches, start=1):
        masks = [
            (rng.random((len(batch), width)) >= dropout) / np.float32(1 - dropout)
            for width in gated_widths
        ]
        grad = compute_gradient(
            layer_views,
            features[batch],
            labels[batch],
            class_weights[labels[batch]],
            masks,
        )
        momentum += (1 - MOMENTUM_DECAY) * (grad - momentum)
        variance += (1 - VARIANCE_DECAY) * (grad * grad - variance)
        bias_corrected_rate = (
            learning_rate
            * (1 - VARIANCE_DECAY**step) ** 0.5
            / (1 - MOMENTUM_DECAY**step)
        )
        parameters -= bias_corrected_rate * momentum / (np.sqrt(variance) + EPSILON)
    return parameters


def flatten(layers: Layers) -> np.ndarray:
    """Concatenate all parameters into one vector, layer by layer, kernel before bias."""
    return np.concatenate([array.ravel() for layer in layers for array in layer])


def unflatten(parameters: np.ndarray, template: Layers) -> Layers:
    """Split a flat parameter vector into views with the same shapes as ``template``."""
    arrays = [array for layer in template for array in layer]
    chunks = np.split(parameters, np.cumsum([array.size for array in arrays])[:-1])
    views = [chunk.reshape(array.shape) for chunk, array in zip(chunks, arrays)]
    return list(zip(views[::2], views[1::2]))


def _forward(
    layers: Layers,
    x: np.ndarray,
    masks: list[np.ndarray] | None = None,
    product: Callable = np.matmul,
) -> tuple[np.ndarray, list, list]:
    """Run the forward pass and return the probabilities, each layer's input and each gated layer's activations."""
    *gated_layers, (dense_kernel, dense_bias), (output_kernel, output_bias) = layers
    inputs, gates = [x], []
    for depth, (kernel, bias) in enumerate(gated_layers):
        z = product(x, kernel) + bias
        width = len(bias) // 3
        input_gate = _sigmoid(z[:, :width])
        candidate = np.tanh(z[:, width:-width])
        output_gate = _sigmoid(z[:, -width:])
        cell = np.tanh(input_gate * candidate)
        x = output_gate * cell * masks[depth] if masks else output_gate * cell
        inputs.append(x)
        gates.append((input_gate, candidate, output_gate, cell))
    inputs.append(np.maximum(product(x, dense_kernel) + dense_bias, 0))
    logits = product(inputs[-1], output_kernel) + output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True), inputs, gates


def _rowwise_matmul(rows: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    return (rows[:, None, :] @ kernel)[:, 0]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * z)
