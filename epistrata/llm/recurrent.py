"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

A word's input is its embedding concatenated with the sum of its character n-gram embeddings. Batches of windows have
shape (step, window), and arrays with a leading axis of size 3 hold the reset gate, update gate and candidate state.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    feature_priors: np.ndarray,
    embedding_dim: int,
    hidden_dim: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialize small random weights, except for one path where ``feature_priors`` increase attention and score."""
    weight_specs = {
        "embeddings": ((len(feature_priors), embedding_dim), 0.02),
        "input": ((2, 3, 2 * embedding_dim, hidden_dim), 0.2),
        "recurrent": ((2, 3, hidden_dim, hidden_dim), 0.1),
        "gate_bias": ((2, 3, 1, hidden_dim), 0.0),
        "readout": ((2, hidden_dim, 2), 0.1),
        "bias": ((1,), 0.0),
    }
    weights = {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in weight_specs.items()
    }
    weights["embeddings"][:, 0] = feature_priors
    weights["embeddings"][0] = 0
    weights["input"][:, 2, ::embedding_dim, 0] = 2
    weights["readout"][:, 0] = 5
    weights["bias"] -= 2
    return weights


def window_logits(
    weights: Weights, features: np.ndarray, windows: np.ndarray, at_once: int = 1024
) -> np.ndarray:
    """Compute logits for windows of word IDs, where 0 is padding. ``features`` has one row of feature IDs per word.

    Each word's input projection is computed once and reused across all windows that contain it.
    """
    gate_inputs = (
        _embed_features(weights, features) @ weights["input"] + weights["gate_bias"]
    )
    logits = np.empty(windows.shape[1], gate_inputs.dtype)
    for start in range(0, len(logits), at_once):
        batch = windows[:, start : start + at_once]
        outputs = 0
        for direction_idx, direction in enumerate(_DIRECTIONS):
            states = np.zeros(
                (len(batch) + 1, batch.shape[1], gate_inputs.shape[-1]),
                gate_inputs.dtype,
            )
            for step, word_ids in enumerate(batch[direction]):
                states[step + 1] = _gru_step(
                    gate_inputs[direction_idx].take(word_ids, 1),
                    states[step],
                    weights["recurrent"][direction_idx],
                )[0]
            outputs = (
                outputs + (states[1:] @ weights["readout"][direction_idx])[direction]
            )
        logits[start : start + at_once] = (
            _attention_pool(outputs, batch > 0)[0] + weights["bias"]
        )
    return logits


def compute_gradients(
    weights: Weights, features: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean log loss over ``windows`` using backpropagation through time."""
    inputs = _embed_features(weights, features[windows])
    outputs, activations = 0, []
    for direction_idx, direction in enumerate(_DIRECTIONS):
        gate_inputs = (
            inputs[direction, None] @ weights["input"][direction_idx]
            + weights["gate_bias"][direction_idx]
        )
        states = np.zeros((len(windows) + 1, *gate_inputs.shape[2:]), inputs.dtype)
        gates = []
        for step, gate_input in enumerate(gate_inputs):
            states[step + 1], *step_gates = _gru_step(
                gate_input, states[step], weights["recurrent"][direction_idx]
            )
            gates.append(step_gates)
        outputs = outputs + (states[1:] @ weights["readout"][direction_idx])[direction]
        activations.append((states, *map(np.array, zip(*gates))))
    pooled, attention = _attention_pool(outputs, windows > 0)

    d_logits = ((sigmoid(pooled + weights["bias"]) - labels) / len(labels)).astype(
        inputs.dtype
    )
    d_outputs = np.stack(
        (d_logits * attention * (outputs[..., 1] - pooled), d_logits * attention),
        axis=-1,
    )
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    d_inputs = np.zeros_like(inputs)
    grads["bias"] += d_logits.sum()
    for direction_idx, (
        direction,
        (states, reset, update, candidate, hidden_proj),
    ) in enumerate(zip(_DIRECTIONS, activations)):
        # Local derivatives of each step's state with respect to the gates' input and hidden-state projections.
        d_candidate = update * (1 - candidate**2)
        d_update = (candidate - states[:-1]) * update * (1 - update)
        d_gates = np.stack(
            (d_candidate * hidden_proj * reset * (1 - reset), d_update, d_candidate),
            axis=1,
        )
        d_hidden_proj = np.stack((d_gates[:, 0], d_update, d_candidate * reset), axis=1)
        d_states = d_outputs[direction] @ weights["readout"][direction_idx].T
        recurrent_transposed = weights["recurrent"][direction_idx].mT
        for step in range(len(windows) - 1, 0, -1):
            d_next_state = d_states[step]
            d_states[step - 1] += d_next_state * (1 - update[step]) + (
                d_hidden_proj[step] * d_next_state @ recurrent_transposed
            ).sum(axis=0)
        d_gates *= d_states[:, None]
        grads["readout"][direction_idx] = (states[1:].mT @ d_outputs[direction]).sum(
            axis=0
        )
        grads["recurrent"][direction_idx] = (
            states[:-1, None].mT @ (d_hidden_proj * d_states[:, None])
        ).sum(axis=0)
        grads["input"][direction_idx] = (inputs[direction, None].mT @ d_gates).sum(
            axis=0
        )
        grads["gate_bias"][direction_idx] = d_gates.sum(axis=0).sum(
            axis=1, keepdims=True
        )
        d_inputs[direction] += (d_gates @ weights["input"][direction_idx].mT).sum(
            axis=1
        )

    feature_ids = features[windows.ravel()]
    word_indices, slots = np.nonzero(feature_ids)
    np.add.at(
        grads["embeddings"],
        feature_ids[word_indices, slots],
        d_inputs.reshape(len(feature_ids), 2, -1)[word_indices, np.sign(slots)],
    )
    return grads


class Adam:
    """Adam with decoupled weight decay on the embeddings to prevent overfitting to mislabeled texts."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        self._weights["embeddings"] *= 1 - learning_rate * self._decay
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (grads[name] - first_moment)
            second_moment += 0.01 * (grads[name] ** 2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + (
                1e-2 if name == "embeddings" else 1e-6
            )
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _embed_features(weights: Weights, features: np.ndarray) -> np.ndarray:
    word_embedding, *ngram_embeddings = (
        weights["embeddings"].take(feature_ids, 0)
        for feature_ids in np.moveaxis(features, -1, 0)
    )
    return np.concatenate((word_embedding, sum(ngram_embeddings)), axis=-1)


def _gru_step(
    gate_inputs: np.ndarray, state: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden_proj = state @ recurrent_weights
    reset, update = sigmoid(gate_inputs[:2] + hidden_proj[:2])
    candidate = np.tanh(gate_inputs[2] + reset * hidden_proj[2])
    return (
        state + update * (candidate - state),
        reset,
        update,
        candidate,
        hidden_proj[2],
    )


def _attention_pool(
    outputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean of output channel 1 and its attention weights, a masked softmax of channel 0."""
    attention_logits = np.where(attention_mask, outputs[..., 0], -1e9)
    attention = np.exp(attention_logits - attention_logits.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * outputs[..., 1]).sum(axis=0), attention
