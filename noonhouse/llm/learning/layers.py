"""Neural network layers and their optimiser.

Arrays have shape ``[step, feature, example]`` or ``[feature, example]``. Calling a layer returns
its output and a backward function, which takes the output gradient, stores the weight gradients
and returns the input gradient.
"""

from collections.abc import Callable

import numpy as np

ForwardResult = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample LeCun normal weights, which preserve input variance. The last axis is the fan-in."""
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


class Layer:
    """Base class holding named weights and their gradients from the latest backward pass."""

    def __init__(self, **weights: np.ndarray):
        self.weights = weights
        self.gradients: dict[str, np.ndarray] = {}


class Dense(Layer):
    """A fully connected layer with no activation."""

    def __init__(self, rng: np.random.Generator, input_size: int, output_size: int):
        matrix = init_weights(rng, output_size, input_size)
        super().__init__(matrix=matrix, bias=np.zeros((output_size, 1), np.float32))

    def __call__(self, inputs: np.ndarray) -> ForwardResult:
        def backward(grad_output: np.ndarray) -> np.ndarray:
            step_axes = tuple(range(inputs.ndim - 2))
            self.gradients["matrix"] = (grad_output @ inputs.mT).sum(step_axes)
            self.gradients["bias"] = grad_output.sum(-1, keepdims=True).sum(step_axes)
            return self.weights["matrix"].T @ grad_output

        return self.weights["matrix"] @ inputs + self.weights["bias"], backward


class AttentionPooling(Layer):
    """An average over time steps, weighted by softmax attention with a learned query."""

    def __init__(self, rng: np.random.Generator, features: int):
        super().__init__(query=init_weights(rng, 1, features))

    def __call__(self, states: np.ndarray) -> ForwardResult:
        scores = self.weights["query"] @ states
        attention = np.exp(scores - scores.max(0))
        attention /= attention.sum(0)
        pooled = (attention * states).sum(0)

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_scores = attention * ((states - pooled) * grad_output).sum(
                1, keepdims=True
            )
            self.gradients["query"] = (grad_scores @ states.mT).sum(0)
            return attention * grad_output + self.weights["query"].T * grad_scores

        return pooled, backward


class Adam:
    """The Adam optimiser (Kingma and Ba), with linear learning rate decay to zero."""

    def __init__(self, layers: list[Layer], learning_rate: float, total_steps: int):
        self._rate = learning_rate
        self._steps = total_steps
        self._done = 0
        self._slots = [
            (layer, name, np.zeros_like(weight), np.zeros_like(weight))
            for layer in layers
            for name, weight in layer.weights.items()
        ]

    def step(self) -> None:
        """Update all weights, consuming their stored gradients."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        learning_rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for layer, name, first_moment, second_moment in self._slots:
            gradient = layer.gradients.pop(name)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            layer.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
