"""Corpus table definitions and their schemas."""

from noonhouse.sources.feeds import Feed

DOCUMENTS = Feed(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Feed("labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"})
BENCHMARK = Feed("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Feed("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Feed("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
