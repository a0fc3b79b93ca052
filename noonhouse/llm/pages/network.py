"""A bidirectional LSTM over a page's blocks, using tag path and hashed bag-of-words features."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from noonhouse.llm.arrays import ragged_range
from noonhouse.llm.learning.layers import Dense, ForwardResult
from noonhouse.llm.learning.recurrent import BidirectionalLSTM
from noonhouse.llm.pages.blocks import Page
from noonhouse.llm.words import plain_words

PATH_NAMES = 256
WORD_BUCKETS = 256
_SHAPE_FEATURES = 3
_POSITION_FEATURES = 4
_FEATURES = PATH_NAMES + WORD_BUCKETS + _SHAPE_FEATURES + _POSITION_FEATURES
_BLOCK_SIZE = 32
_STATE_SIZE = 16
_BLOCK_BATCH_SIZE = 2048
_MAX_NAME_LENGTH = 16
_MAX_STEPS = 4
# An element is a page wrapper if it contains a content tag and at least this fraction of all blocks.
_WRAPPER_SHARE = 0.9
_CONTENT_TAGS = ("h1", "article", "main")


class BlockFeatures:
    """Per-block input features for a list of pages, stored in packed form until needed."""

    def __init__(self, pages: list[Page], name_bits: dict[str, int]):
        self.sizes = np.array([len(page.texts) for page in pages])
        texts = pa.array(chain.from_iterable(page.texts for page in pages), pa.string())
        self._texts = pc.replace_substring(texts, "©", " copyright ")
        self._places = np.float32(
            [position for page in pages for position in _places(page)]
        )
        path_masks = (mask for page in pages for mask in _paths(page, name_bits))
        packed = b"".join(mask.to_bytes(PATH_NAMES // 8) for mask in path_masks)
        self._paths = np.frombuffer(packed, np.uint8).reshape(-1, PATH_NAMES // 8)
        self._linked = np.float32(
            [density for page in pages for density in page.linked]
        )
        self._is_sentence = np.float32(
            [text[-1] in ".!?" for page in pages for text in page.texts]
        )

    def matrices(self) -> Iterator[np.ndarray]:
        """Yield batched (feature, block) matrices of path, hashed word, shape and position features."""
        for start in range(0, self.sizes.sum(), _BLOCK_BATCH_SIZE):
            yield self._matrix(slice(start, start + _BLOCK_BATCH_SIZE))

    def _matrix(self, block_slice: slice) -> np.ndarray:
        words = plain_words(self._texts[block_slice])
        block_indices, _ = ragged_range(words.counts)
        # Count each word once, or a frequent word could mimic boilerplate through a hash collision.
        bag_of_words = np.zeros((WORD_BUCKETS, len(words.counts)), np.float32)
        bag_of_words[words.hashes % WORD_BUCKETS, block_indices] = 3 / (
            words.counts[block_indices] + 2
        )
        features = [
            np.unpackbits(self._paths[block_slice], axis=1).T,
            bag_of_words,
            np.log1p(words.counts.clip(max=100)) / 4,
            self._linked[block_slice],
            self._is_sentence[block_slice],
            self._places[block_slice].T,
        ]
        return np.vstack(features, dtype=np.float32)


def _paths(page: Page, name_bits: dict[str, int]) -> list[int]:
    """Return a bitmask per block of its ancestors' in-vocabulary names, excluding page wrappers."""
    block_counts = [0] * len(page.names)
    has_content = [False] * len(page.names)
    for owner in page.owners:
        block_counts[owner] += 1
    for element in range(len(block_counts) - 1, 0, -1):
        parent = page.parents[element]
        block_counts[parent] += block_counts[element]
        has_content[parent] |= (
            has_content[element] or page.names[element][0] in _CONTENT_TAGS
        )
    path_masks = [0] * len(block_counts)
    for element, names in enumerate(page.names):
        path_masks[element] = path_masks[page.parents[element]]
        if (
            not has_content[element]
            or block_counts[element] < _WRAPPER_SHARE * block_counts[0]
        ):
            path_masks[element] |= _names_to_bitmask(names, name_bits)
    inline_masks = (_names_to_bitmask(names, name_bits) for names in page.inline_names)
    return [path_masks[owner] | mask for owner, mask in zip(page.owners, inline_masks)]


def _names_to_bitmask(names: list[str], name_bits: dict[str, int]) -> int:
    """Encode names as a bitmask. An unknown compound of two known names ("sitefooter") sets both."""
    mask = 0
    for name in names:
        if name in name_bits:
            mask |= name_bits[name]
            continue
        for split in range(3, min(len(name) - 1, _MAX_NAME_LENGTH)):
            if name[:split] in name_bits and f".{name[split:]}" in name_bits:
                mask |= name_bits[name[:split]] | name_bits[f".{name[split:]}"]
    return mask


def _places(page: Page) -> Iterator[tuple[float, float, float, bool]]:
    """Yield each block's DOM position features, which distinguish sections without semantic markup.

    The features are the steps up and down the tree from the previous block, the fraction of the
    page's non-link text under its element's parent, and whether it is inside the parent of an <h1>.
    """
    char_counts = [0.0] * len(page.names)
    near_title = [False] * len(page.names)
    for owner, text, link_density in zip(page.owners, page.texts, page.linked):
        char_counts[owner] += len(text) * (1 - link_density)
    for element in range(len(char_counts) - 1, 0, -1):
        char_counts[page.parents[element]] += char_counts[element]
        near_title[page.parents[element]] |= page.names[element][0] == "h1"
    for element, parent in enumerate(page.parents):
        near_title[element] |= near_title[parent]
    for previous, owner in zip([0, *page.owners], page.owners):
        steps_up, steps_down, current = 0, 0, owner
        while previous != current:
            if previous > current:
                steps_up = steps_up + 1
                previous = page.parents[previous]
            else:
                steps_down = steps_down + 1
                current = page.parents[current]
        text_fraction = char_counts[page.parents[owner]] / (char_counts[0] + 1)
        yield min(steps_up, _MAX_STEPS) / 2, min(
            steps_down, _MAX_STEPS
        ) / 2, text_fraction, near_title[owner]


class BlockLabeller:
    """Predicts the log-odds that each block is main text. ``names`` is the tag path vocabulary."""

    def __init__(self, names: list[str], rng: np.random.Generator):
        self.name_bits = {name: 1 << bit for bit, name in enumerate(names[:PATH_NAMES])}
        self.embedding = Dense(rng, _FEATURES, _BLOCK_SIZE)
        self.recurrent = BidirectionalLSTM(rng, _BLOCK_SIZE, _STATE_SIZE)
        self.output = Dense(rng, _BLOCK_SIZE + 2 * _STATE_SIZE, 1)
        self.layers = [self.embedding, self.recurrent, self.output]

    def in_context(
        self, embeddings: np.ndarray, page_sizes: np.ndarray, training: bool = False
    ) -> ForwardResult:
        """Return logits and a backward function for block embeddings grouped by ``page_sizes``."""
        page_indices, steps = ragged_range(page_sizes)
        padded = np.zeros(
            (page_sizes.max(), _BLOCK_SIZE, len(page_sizes)), embeddings.dtype
        )
        padded[steps, :, page_indices] = np.tanh(embeddings).T
        states, recurrent_backward = self.recurrent(
            padded, np.arange(len(padded))[:, None] < page_sizes, training
        )
        logits, output_backward = self.output(np.concatenate([padded, states], axis=1))

        def backward(gradient: np.ndarray) -> np.ndarray:
            grad_logits = np.zeros_like(logits)
            grad_logits[steps, 0, page_indices] = gradient
            grad_skip, grad_states = np.split(
                output_backward(grad_logits), [_BLOCK_SIZE], axis=1
            )
            return (
                (grad_skip + recurrent_backward(grad_states)) * (1 - padded * padded)
            )[steps, :, page_indices].T

        return logits[steps, 0, page_indices], backward

    def scores(self, pages: list[Page]) -> list[np.ndarray]:
        """Return the block logits for each page. Pages of similar length are batched together."""
        results = [np.zeros(0)] * len(pages)
        length_buckets = np.array([len(page.texts).bit_length() for page in pages])
        for batch in (
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
            if bucket
        ):
            features = BlockFeatures([pages[i] for i in batch], self.name_bits)
            embeddings = [self.embedding(matrix)[0] for matrix in features.matrices()]
            logits, _ = self.in_context(np.hstack(embeddings), features.sizes)
            for i, page_logits in zip(batch, np.split(logits, features.sizes.cumsum())):
                results[i] = page_logits
        return results
