"""Train the block labeller and use it to extract the main text of pages."""

from collections import Counter
from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from noonhouse.llm.arrays import sizes_to_offsets, ragged_range
from noonhouse.llm.batches import apply_text_udf
from noonhouse.llm.corpus import bounded_sample, sanitize_text
from noonhouse.llm.learning.layers import Adam, sigmoid
from noonhouse.llm.pages.blocks import parse_page
from noonhouse.llm.pages.layouts import SyntheticPageGenerator
from noonhouse.llm.pages.network import BlockFeatures, BlockLabeller

_TRAINING_STEPS = 900
_BATCH_PAGES = 24
_FALLBACK_PROSE = [
    "Few words",
    "This sentence stands in for prose where pages have none.",
    "Yes.",
]


def fit_block_labeller(
    examples: Iterable[tuple[str, str]], seed: int = 0
) -> BlockLabeller:
    """Fit on (HTML, main text) pairs. A block is positive if it equals a line of the main text."""
    parsed = [(parse_page(html), set(text.split("\n"))) for html, text in examples]
    parsed = sorted(
        (pair for pair in parsed if pair[0].texts), key=lambda pair: len(pair[0].texts)
    )
    if not parsed:
        raise ValueError("no example has any text")
    pages = [page for page, _ in parsed]
    labels = np.float32(
        [text in main_lines for page, main_lines in parsed for text in page.texts]
    )
    name_counts = Counter(
        name for page in pages for element in page.names for name in element
    )
    rng = np.random.default_rng(seed)
    labeller = BlockLabeller([name for name, _ in name_counts.most_common()], rng)
    features = BlockFeatures(pages, labeller.name_bits)
    feature_matrix = np.concatenate(
        [matrix.T.astype(np.float16, order="C") for matrix in features.matrices()]
    )
    offsets = sizes_to_offsets(features.sizes)

    optimiser = Adam(labeller.layers, 0.02, _TRAINING_STEPS)
    for centre in rng.integers(len(pages), size=_TRAINING_STEPS):
        # Pages are sorted by length, so sampling nearby indices reduces padding.
        batch = rng.normal(centre, len(pages) / 20, _BATCH_PAGES)
        batch = batch.astype(int).clip(0, len(pages) - 1)
        page_indices, positions = ragged_range(features.sizes[batch])
        block_indices = offsets[batch[page_indices]] + positions
        embeddings, embedding_backward = labeller.embedding(
            feature_matrix[block_indices].T.astype(np.float32)
        )
        logits, context_backward = labeller.in_context(
            embeddings, features.sizes[batch], training=True
        )
        embedding_backward(
            context_backward(
                (sigmoid(logits) - labels[block_indices]) / len(block_indices)
            )
        )
        optimiser.step()
    return labeller


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_bytes: int = 8 << 20,
    num_layouts: int = 3000,
) -> BlockLabeller:
    """Train without labelled data, on ``num_layouts`` synthetic pages filled with real text.

    The text is sampled from at most ``max_pages`` ``html`` values, limited to ``max_bytes`` in total.
    """
    sample = bounded_sample(
        pages.select(sanitize_text("html").alias("html")), "html", max_pages, max_bytes
    )
    paragraphs = [text for row in sample for text in parse_page(row.html).texts]
    generator = SyntheticPageGenerator(paragraphs + _FALLBACK_PROSE, seed=0)
    return fit_block_labeller(generator.page() for _ in range(num_layouts))


def predict_main_texts(htmls: list[str], labeller: BlockLabeller) -> list[str]:
    """Return each page's main text blocks in document order, joined by newlines."""
    pages = [parse_page(html) for html in htmls]
    scored_pages = zip(pages, labeller.scores(pages))
    return [
        "\n".join(compress(page.texts, logits > 0)) for page, logits in scored_pages
    ]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace ``html`` and any existing ``text`` column with the main ``text``, without a shuffle.

    Pages are not truncated, and each block is classified in the context of its whole page. Null,
    empty and boilerplate-only pages yield an empty string. All rows are kept and processed
    independently, so ids may be null or duplicated. Empty input yields empty output.
    """

    def extract_slice(htmls: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(htmls.to_pylist(), labeller), pa.string())

    return pages.withColumn(
        "text", apply_text_udf(extract_slice, sanitize_text("html"), "string")
    ).drop("html")
