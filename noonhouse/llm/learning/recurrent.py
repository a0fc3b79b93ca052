"""Bidirectional recurrent layers. Both directions run together, stacked on a separate axis."""

import numpy as np

from noonhouse.llm.learning.layers import Layer, ForwardResult, init_weights, sigmoid


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


def _concat_directions(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


class _Bidirectional(Layer):
    gates: int

    def __init__(self, rng: np.random.Generator, input_size: int, size: int):
        super().__init__(
            input=init_weights(rng, 2, self.gates * size, input_size),
            state=init_weights(rng, 2, self.gates * size, size),
            bias=np.zeros((2, self.gates * size, 1), np.float32),
        )
        self.size = size

    def _start(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stack inputs for both directions and allocate zeroed states, including the initial one."""
        shape = (len(inputs) + 1, 2, self.size, inputs.shape[-1])
        return _stack_directions(inputs, inputs), np.zeros(shape, inputs.dtype)

    def _finish(
        self,
        stacked_inputs: np.ndarray,
        states: np.ndarray,
        grad_input_proj: np.ndarray,
        grad_state_proj: np.ndarray,
    ) -> np.ndarray:
        """Store weight gradients and return the input gradient, given gate projection gradients."""
        self.gradients["input"] = (grad_input_proj @ stacked_inputs.mT).sum(0)
        self.gradients["state"] = (grad_state_proj @ states[:-1].mT).sum(0)
        self.gradients["bias"] = grad_input_proj.sum(0).sum(-1, keepdims=True)
        grad_inputs = self.weights["input"].mT @ grad_input_proj
        return grad_inputs[:, 0] + grad_inputs[::-1, 1]


class BidirectionalGRU(_Bidirectional):
    """Gated recurrent units (Cho et al., 2014). The output has ``2 * size`` features."""

    gates = 3

    def __call__(self, inputs: np.ndarray, training: bool = False) -> ForwardResult:
        size, cache = self.size, []
        stacked_inputs, states = self._start(inputs)
        for step, state in enumerate(states[:-1]):
            input_proj = (
                self.weights["input"] @ stacked_inputs[step] + self.weights["bias"]
            )
            state_proj = self.weights["state"] @ state
            gates = sigmoid(input_proj[:, :-size] + state_proj[:, :-size])
            reset_gate, update_gate = gates[:, :size], gates[:, size:]
            candidate = np.tanh(
                input_proj[:, -size:] + reset_gate * state_proj[:, -size:]
            )
            states[step + 1] = candidate + update_gate * (state - candidate)
            if training:
                cache.append(
                    (reset_gate, update_gate, candidate, state_proj[:, -size:])
                )

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_stacked = _stack_directions(
                grad_output[:, :size], grad_output[:, size:]
            )
            grad_recurrent = 0
            grad_input_proj, grad_state_proj = [], []
            for step, (reset_gate, update_gate, candidate, state_proj) in reversed(
                list(enumerate(cache))
            ):
                grad_state = grad_stacked[step] + grad_recurrent
                grad_candidate = (
                    grad_state * (1 - update_gate) * (1 - candidate * candidate)
                )
                grad_reset = grad_candidate * state_proj * reset_gate * (1 - reset_gate)
                grad_update = (
                    grad_state
                    * (states[step] - candidate)
                    * update_gate
                    * (1 - update_gate)
                )
                grad_input_proj.append(
                    np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
                )
                grad_state_proj.append(
                    np.concatenate(
                        [grad_reset, grad_update, grad_candidate * reset_gate], axis=1
                    )
                )
                grad_recurrent = (
                    grad_state * update_gate
                    + self.weights["state"].mT @ grad_state_proj[-1]
                )
            return self._finish(
                stacked_inputs,
                states,
                np.stack(grad_input_proj[::-1]),
                np.stack(grad_state_proj[::-1]),
            )

        return _concat_directions(states[1:]), backward


class BidirectionalLSTM(_Bidirectional):
    """Long short-term memory (Hochreiter and Schmidhuber, 1997), with ``2 * size`` outputs.

    The state is zero wherever ``mask[step, example]`` is false, so padding has no effect.
    """

    gates = 4

    def __init__(self, rng: np.random.Generator, input_size: int, size: int):
        super().__init__(rng, input_size, size)
        # Initial forget gate biases cover timescales from a few steps to a few hundred.
        self.weights["bias"][:, size : 2 * size, 0] = np.linspace(0, 5, size)
        self.weights["bias"][:, :size, 0] = -np.linspace(0, 2, size)

    def __call__(
        self, inputs: np.ndarray, mask: np.ndarray, training: bool = False
    ) -> ForwardResult:
        size, cache = self.size, []
        stacked_inputs, states = self._start(inputs)
        mask, cell = _stack_directions(mask, mask)[:, :, None], states[0]
        for step, state in enumerate(states[:-1]):
            preactivations = (
                self.weights["input"] @ stacked_inputs[step]
                + self.weights["state"] @ state
            )
            preactivations += self.weights["bias"]
            gates, candidate = sigmoid(preactivations[:, :-size]), np.tanh(
                preactivations[:, -size:]
            )
            input_gate, forget_gate, output_gate = (
                gates[:, :size],
                gates[:, size:-size],
                gates[:, -size:],
            )
            prev_cell, cell = (
                cell,
                (forget_gate * cell + input_gate * candidate) * mask[step],
            )
            cell_tanh = np.tanh(cell)
            states[step + 1] = output_gate * cell_tanh
            if training:
                cache.append(
                    (
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_stacked = _stack_directions(
                grad_output[:, :size], grad_output[:, size:]
            )
            grad_preactivations = []
            grad_recurrent = 0
            grad_cell = 0
            for step in reversed(range(len(cache))):
                (
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    prev_cell,
                    cell_tanh,
                ) = cache[step]
                grad_state = grad_stacked[step] + grad_recurrent
                grad_cell = (
                    grad_cell + grad_state * output_gate * (1 - cell_tanh * cell_tanh)
                ) * mask[step]
                grad_gates = [
                    grad_cell * candidate * input_gate * (1 - input_gate),
                    grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                    grad_state * cell_tanh * output_gate * (1 - output_gate),
                    grad_cell * input_gate * (1 - candidate * candidate),
                ]
                grad_preactivations.append(np.concatenate(grad_gates, axis=1))
                grad_recurrent = self.weights["state"].mT @ grad_preactivations[-1]
                grad_cell = grad_cell * forget_gate
            grad_preactivations = np.stack(grad_preactivations[::-1])
            return self._finish(
                stacked_inputs, states, grad_preactivations, grad_preactivations
            )

        return _concat_directions(states[1:]), backward
