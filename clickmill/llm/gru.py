"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, sequence), so that a step in both directions takes
one matrix product and a few operations on contiguous memory.
"""

from typing import NamedTuple

import numpy as np

from clickmill.llm.arrays import softmax


class Network(NamedTuple):
    """Model parameters. Gate rows are ordered as reset gate, update gate and candidate state."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    query: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise a network with random weights. To give the gates a bias, fix an input at 1."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) * shape[-1] ** -0.5

        gate_weights = (
            init_weights(2, 3 * hidden_size, input_size),
            init_weights(2, 3 * hidden_size, hidden_size) / 2,
        )
        return cls(
            *gate_weights,
            init_weights(2 * hidden_size),
            init_weights(2 * hidden_size),
            np.zeros(1, np.float32)
        )


class ForwardPass(NamedTuple):
    """The ``logits`` for a batch of sequences and the activations cached for ``backward``."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def forward(
    network: Network, inputs: np.ndarray, mask: np.ndarray, trace: bool = False
) -> ForwardPass:
    """Run the forward pass on (step, sequence, feature) inputs, attending to steps in ``mask``."""
    (num_steps, batch_size, _), hidden_size = (
        inputs.shape,
        network.state_weights.shape[2],
    )
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = network.input_weights @ bidir_inputs[step]
        state_proj = network.state_weights @ states[step]
        gate_values = (
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        # 0.5 * tanh(x) + 0.5 equals sigmoid(2 * x).
        np.tanh(gate_values, out=gate_values)
        gate_values *= 0.5
        gate_values += 0.5
        reset = gate_values[:, :hidden_size]
        update = gate_values[:, hidden_size:]
        recurrent = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if trace:
            gates.append((reset, update, recurrent, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention = softmax(np.where(mask, network.query @ outputs, -np.inf), axis=0)
    # The readout is linear, so pooling per-step logits equals applying it to the pooled state.
    step_logits = network.readout @ outputs
    logits = (attention * step_logits).sum(axis=0) + network.bias
    return ForwardPass(
        logits, bidir_inputs, states, gates, outputs, attention, step_logits
    )


def backward(
    network: Network, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Backpropagate the loss gradient ``d_logits`` and return the parameter and input gradients.

    ``cache`` must come from a call to ``forward`` with ``trace=True``.
    """
    d_step_logits = d_logits * cache.attention
    d_attention_scores = d_step_logits * (cache.votes - (cache.logits - network.bias))
    d_outputs = d_step_logits[:, None] * network.readout[:, None]
    d_outputs += d_attention_scores[:, None] * network.query[:, None]
    d_forward, d_reverse = np.split(d_outputs, 2, axis=1)
    d_states = np.stack([d_forward, d_reverse[::-1]], axis=1)

    d_input_proj, d_state_proj, d_hidden = [], [], 0
    for step in reversed(range(len(cache.gates))):
        reset, update, recurrent, candidate = cache.gates[step]
        d_hidden = d_hidden + d_states[step]
        d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * recurrent * 2 * reset * (1 - reset)
        d_update = (
            d_hidden * (cache.states[step] - candidate) * 2 * update * (1 - update)
        )
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
        d_state_proj.append(
            np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        )
        d_hidden = d_hidden * update + network.state_weights.mT @ d_state_proj[-1]

    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    grads = Network(
        (d_input_proj @ cache.inputs.mT).sum(axis=0),
        (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        np.einsum("sfn,sn->f", cache.outputs, d_attention_scores),
        np.einsum("sfn,sn->f", cache.outputs, d_step_logits),
        d_logits.sum(keepdims=True),
    )
    d_inputs = d_input_proj.mT @ network.input_weights
    return grads, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: tuple[np.ndarray, ...]):
        self._parameters, self._steps = parameters, 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, grads: tuple[np.ndarray, ...], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, (first_moment, second_moment), grad in zip(
            self._parameters, self._moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
