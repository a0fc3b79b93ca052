"""Character-level CNN that scores a candidate secret together with its surrounding context."""

import numpy as np

from noonhouse.llm.learning.layers import Dense, Layer, ForwardResult, init_weights

# Each window has three zones: left context, a chunk of the candidate, and right context.
ZONE_WIDTHS = (32, 48, 16)
_OVERLAP = 8
_FILLER, _OTHER = "\0", 127
_KERNEL_SIZE = 5
_NUM_FILTERS = 32
_HIDDEN_SIZE = 32


def extract_windows(text: str, start: int, end: int) -> list[str]:
    """Return windows covering the whole candidate, each with the same left and right context."""
    left_width, chunk_width, right_width = ZONE_WIDTHS
    left = text[max(0, start - left_width) : start].rjust(left_width, _FILLER)
    right = text[end : end + right_width].ljust(right_width, _FILLER)
    chunk_starts = [
        *range(start, end - chunk_width, chunk_width - _OVERLAP),
        max(start, end - chunk_width),
    ]
    return [
        left
        + text[pos : min(end, pos + chunk_width)].ljust(chunk_width, _FILLER)
        + right
        for pos in chunk_starts
    ]


def encode_windows(windows: list[str]) -> np.ndarray:
    """Return character codes of shape (steps, windows). Non-ASCII characters share one code."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4")
    return np.minimum(codes, _OTHER).astype(np.uint8).reshape(-1, sum(ZONE_WIDTHS)).T


class CharacterEmbedding(Layer):
    """Character embedding initialised from character-class indicators and random features."""

    def __init__(self, rng: np.random.Generator, num_random_features: int = 8):
        predicates = (
            str.isdigit,
            str.isupper,
            str.islower,
            str.isspace,
            "0123456789abcdef".count,
        )
        class_features = np.float32(
            [[pred(chr(code)) for code in range(_OTHER + 1)] for pred in predicates]
        )
        lowercase_codes = [ord(chr(code).lower()) for code in range(_OTHER + 1)]
        random_features = init_weights(rng, _OTHER + 1, num_random_features)[
            lowercase_codes
        ].T
        super().__init__(vectors=np.concatenate([class_features, 2 * random_features]))

    def __call__(self, codes: np.ndarray) -> ForwardResult:
        def backward(gradient: np.ndarray) -> None:
            feature_grads = (grad.ravel() for grad in gradient.swapaxes(0, 1))
            grad_sums = [
                np.bincount(codes.ravel(), grad, _OTHER + 1) for grad in feature_grads
            ]
            self.gradients["vectors"] = np.array(grad_sums, gradient.dtype)

        return self.weights["vectors"].take(codes, axis=1).swapaxes(0, 1), backward


class PooledConvolution(Dense):
    """1D convolution followed by max pooling over each zone."""

    def __init__(self, rng: np.random.Generator, in_channels: int, num_filters: int):
        super().__init__(rng, _KERNEL_SIZE * in_channels, num_filters)

    def __call__(self, inputs: np.ndarray) -> ForwardResult:
        padding, steps = _KERNEL_SIZE // 2, len(inputs)
        padded = np.pad(inputs, ((padding, padding), (0, 0), (0, 0)))
        stacked = np.concatenate(
            [padded[shift : shift + steps] for shift in range(_KERNEL_SIZE)], axis=1
        )
        feature_maps, dense_backward = super().__call__(stacked)
        zones = np.split(feature_maps, np.cumsum(ZONE_WIDTHS)[:-1])
        pooled = [zone.max(0) for zone in zones]

        def backward(gradient: np.ndarray) -> np.ndarray:
            zone_grads = []
            for zone, zone_max, grad in zip(
                zones, pooled, np.split(gradient, len(ZONE_WIDTHS))
            ):
                is_max = zone == zone_max
                zone_grads.append(is_max * (grad / is_max.sum(0, dtype=grad.dtype)))
            input_grad = np.zeros_like(padded)
            for shift, grad in enumerate(
                np.split(dense_backward(np.concatenate(zone_grads)), _KERNEL_SIZE, 1)
            ):
                input_grad[shift : shift + steps] += grad
            return input_grad[padding:-padding]

        return np.concatenate(pooled), backward


class CharacterNetwork:
    """Binary classifier that outputs, per window, the log-odds that its candidate is a secret."""

    def __init__(self, rng: np.random.Generator):
        self.embedding = CharacterEmbedding(rng)
        self.convolution = PooledConvolution(
            rng, len(self.embedding.weights["vectors"]), _NUM_FILTERS
        )
        self.hidden = Dense(rng, len(ZONE_WIDTHS) * _NUM_FILTERS, _HIDDEN_SIZE)
        self.output = Dense(rng, _HIDDEN_SIZE, 1)
        self.layers = [self.embedding, self.convolution, self.hidden, self.output]

    def __call__(self, codes: np.ndarray) -> ForwardResult:
        embeddings, embedding_backward = self.embedding(codes)
        pooled, conv_backward = self.convolution(embeddings)
        pre_activations, hidden_backward = self.hidden(pooled)
        slopes = np.where(pre_activations > 0, 1, 0.1).astype(pre_activations.dtype)
        scores, output_backward = self.output(pre_activations * slopes)

        def backward(gradient: np.ndarray) -> None:
            embedding_backward(
                conv_backward(hidden_backward(output_backward(gradient[None]) * slopes))
            )

        return scores[0], backward
