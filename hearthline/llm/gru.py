"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Inputs have shape (steps, windows, features). Internally, windows are the last axis and direction is
a separate axis, so each time step is vectorised over all windows and both directions.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Gates are stacked in the order update, reset, candidate."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": rng.normal(0, 0.1, 2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardPass:
    """A forward pass that computes ``logits``. Set ``training`` to cache activations for ``backward``."""

    def __init__(self, weights: Weights, inputs: np.ndarray, training: bool = False):
        n_steps, n_windows, _ = inputs.shape
        n_hidden = weights["recurrent"].shape[2]
        self._weights, self._steps = weights, []
        states = np.empty((n_steps, 2, n_hidden, n_windows), inputs.dtype)
        state = np.zeros_like(states[0])
        for step in range(n_steps):
            step_inputs = inputs[[step, -1 - step]]
            input_proj = weights["input"] @ step_inputs.mT
            input_proj += weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            hidden_proj = hidden_proj[:, -n_hidden:]
            candidate = np.tanh(input_proj[:, -n_hidden:] + reset * hidden_proj)
            if training:
                self._steps.append(
                    (step_inputs, state, update, reset, candidate, hidden_proj)
                )
            state = candidate + update * (state - candidate)
            states[step, 0], states[-1 - step, 1] = state
        self._states = states.reshape(n_steps, 2 * n_hidden, n_windows)
        scores = weights["attention"] @ self._states
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tw,thw->hw", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the weight and input gradients."""
        weights, (n_steps, _, n_windows) = self._weights, self._states.shape
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["output"] += self._pooled @ d_logits
        grads["output_bias"] += d_logits.sum()
        d_pooled = weights["output"][:, None] * d_logits
        d_scores = self._attention * ((self._states - self._pooled) * d_pooled).sum(
            axis=1
        )
        grads["attention"] += np.einsum("tw,thw->h", d_scores, self._states)
        d_states = self._attention[:, None] * d_pooled
        d_states += d_scores[:, None] * weights["attention"][:, None]
        d_states = d_states.reshape(n_steps, 2, -1, n_windows)

        d_inputs = np.zeros(
            (n_steps, n_windows, weights["input"].shape[2]), d_states.dtype
        )
        d_state = np.zeros_like(d_states[0])
        for step in reversed(range(n_steps)):
            step_inputs, prev_state, update, reset, candidate, hidden_proj = (
                self._steps[step]
            )
            d_state = d_state + np.stack([d_states[step, 0], d_states[-1 - step, 1]])
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ step_inputs
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            d_forward, d_backward = d_input_proj.mT @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        return grads, d_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (grads[name] - first_moment)
            second_moment += 0.01 * (grads[name] ** 2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
