"""Score and filter documents with a trained toxicity network.

A document's score comes from its most toxic windows, so a slur is not diluted by a long text.
Scoring uses only the full text and needs no shuffle. Null or empty text is scored as one empty
window. Rows are independent, so ids may be null or duplicated, and empty input gives empty output.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from noonhouse.llm.batches import apply_text_udf
from noonhouse.llm.corpus import sanitize_text
from noonhouse.llm.learning.calibration import Calibration
from noonhouse.llm.toxicity.network import UNSEEN, WindowNetwork
from noonhouse.llm.toxicity.reading import read_texts

THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its score calibration."""

    network: WindowNetwork
    calibration: Calibration

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.calibration(self.network.text_scores(read_texts(texts), UNSEEN))
        )


def toxicity(model: ToxicityModel) -> Column:
    """Return a column with the probability that ``text`` is toxic."""
    return apply_text_udf(model, sanitize_text(), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for each row. Extra columns are ignored."""
    return docs.select("doc_id", toxicity(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns."""
    return docs.where(toxicity(model) < threshold)
