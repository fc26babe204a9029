"""Forward and backward passes of a small gated recurrent network, for one batch inside a task.

The cell is a minimal gated unit without a reset gate: an update gate interpolates between the hidden
state and a candidate state. The final hidden state feeds a linear output layer.
"""

from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Layer sizes. Weights are one flat vector, which makes them easy to average and to store."""

    inputs: int
    hidden: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with the gates biased to retain most of the hidden state."""
        num_weights = (
            (self.inputs + self.hidden + 1) * 2 * self.hidden + self.hidden + 1
        )
        weights = np.random.default_rng(seed).normal(0, 0.05, num_weights)
        _, _, bias, _, _ = self._unpack(weights)
        bias[: self.hidden] = -0.7
        return weights

    def predict(
        self, weights: np.ndarray, inputs: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Predict from `inputs` of shape (step, sequence, feature), skipping steps where `mask` is zero."""
        return self._forward(weights, inputs, mask)[0]

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        mask: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of half the mean squared error by backpropagation through time."""
        _, w_state, _, w_out, _ = self._unpack(weights)
        outputs, states, activations = self._forward(weights, inputs, mask)
        d_output = (outputs - targets) / len(targets)

        d_state = np.outer(d_output, w_out)
        d_layer = 1 - activations**2
        for step in reversed(range(len(inputs))):
            gate, candidate = self._gate(activations[step], mask[step])
            d_gate = d_state * (candidate - states[step]) * mask[step, :, None] / 2
            d_layer[step] *= np.hstack([d_gate, d_state * gate])
            d_state = d_state * (1 - gate) + d_layer[step] @ w_state.T

        d_layer = d_layer.reshape(-1, 2 * self.hidden)
        grads = (
            inputs.reshape(-1, self.inputs).T @ d_layer,
            states[:-1].reshape(-1, self.hidden).T @ d_layer,
            d_layer.sum(axis=0),
            d_output @ states[-1],
            d_output.sum(),
        )
        return np.concatenate([np.ravel(grad) for grad in grads])

    def _forward(self, weights: np.ndarray, inputs: np.ndarray, mask: np.ndarray):
        w_input, w_state, bias, w_out, bias_out = self._unpack(weights)
        states = np.zeros(
            (len(inputs) + 1, inputs.shape[1], self.hidden), weights.dtype
        )
        activations = inputs @ w_input + bias
        for step, state in enumerate(states[:-1]):
            np.tanh(activations[step] + state @ w_state, out=activations[step])
            gate, candidate = self._gate(activations[step], mask[step])
            states[step + 1] = state + gate * (candidate - state)
        return states[-1] @ w_out + bias_out, states, activations

    def _gate(
        self, activation: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gate = (1 + activation[:, : self.hidden]) * (mask[:, None] / 2)
        return gate, activation[:, self.hidden :]

    def _unpack(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        layer = weights[: -self.hidden - 1].reshape(-1, 2 * self.hidden)
        output = weights[-self.hidden - 1 :]
        return (
            layer[: self.inputs],
            layer[self.inputs : -1],
            layer[-1],
            output[:-1],
            output[-1],
        )
