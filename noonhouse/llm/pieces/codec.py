"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

Token ids and decoded text match the SentencePiece library. As in that library, U+2581 in the input
is treated as a space, so it does not survive a round trip.
"""

import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from noonhouse.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    sizes_to_offsets,
    slice_by_size,
)
from noonhouse.llm.batches import (
    SLICE_BYTES,
    map_batches,
    map_text_slices,
    get_column_type,
)
from noonhouse.llm.corpus import sanitize_text
from noonhouse.llm.pieces.model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    PieceModel,
    parse_model,
)
from noonhouse.llm.pieces.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
UNKNOWN_TEXT = " ⁇ "
_CACHED_TEXT_BYTES = 4 << 20
_ID_BYTES = 4


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model from a local file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return parse_model(file.read())


class PieceCodec:
    """Encodes and decodes Arrow arrays.

    Texts are split into chunks at boundaries that no piece can span, mostly between words. This
    preserves every possible segmentation, and results are cached for repeated chunks.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[:, 0x80:0xC0] = True
        data, offsets = unpack_binary_array(pa.array(list(model.ids_of(NORMAL))))
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._adjacent[data[inner_positions - 1], data[inner_positions]] = True
        self._surfaces = pa.array(
            map(_piece_to_bytes, model.pieces, model.kinds), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = unpack_binary_array(self._prepared(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pack_binary_array(data, boundaries).dictionary_encode()
        encoded_chunks = self._packed_ids(
            chunks.dictionary.to_numpy(zero_copy_only=False)
        )
        packed, chunk_offsets = unpack_binary_array(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices)
        )
        ids = packed.view(np.int32)
        offsets = chunk_offsets[np.searchsorted(boundaries, offsets)] // _ID_BYTES
        return pa.ListArray.from_arrays(*self._with_unknown_runs_joined(offsets, ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and out-of-range ids are treated as unknown."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._segmenter.unknown_id,
        )
        data, piece_offsets = unpack_binary_array(self._surfaces.take(flat_ids))
        text_offsets = piece_offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        texts = []
        for start, end, first_piece in zip(
            text_offsets,
            text_offsets[1:],
            np.searchsorted(piece_offsets, text_offsets, "right") - 1,
        ):
            text = data[start:end].tobytes().decode(errors="replace")
            has_dummy_prefix = (
                text
                and self._model.add_space
                and self._model.kinds[flat_ids[first_piece]] == NORMAL
            )
            texts.append(text.removeprefix(" ") if has_dummy_prefix else text)
        return pa.array(texts, pa.string())

    def _prepared(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._model.squeeze_spaces:
            texts = pc.ascii_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._model.add_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return texts

    def _packed_ids(self, chunks: Sequence[bytes]) -> list[bytes]:
        if self._known_bytes > _CACHED_TEXT_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_misses = sorted(filterfalse(self._known.__contains__, chunks))
        for chunk, ids in zip(
            cache_misses, self._segmenter.segment(map(bytes.decode, cache_misses))
        ):
            self._known[chunk] = array("i", ids).tobytes()
        self._known_bytes += sum(map(len, cache_misses))
        return list(map(self._known.get, chunks))

    def _with_unknown_runs_joined(self, offsets: np.ndarray, ids: np.ndarray) -> tuple:
        unknown_positions = np.flatnonzero(ids == self._segmenter.unknown_id)
        repeat_positions = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return offsets - np.searchsorted(repeat_positions, offsets), np.delete(
            ids, repeat_positions
        )


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    return {NORMAL: piece, CONTROL: ""}.get(kind, UNKNOWN_TEXT).encode()


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` is true if decoding reproduces the text. Texts are not truncated, and null or
    empty text yields no token ids. Document ids may be null or duplicated, other columns are
    ignored, and empty input yields empty output. Ties between segmentations go to the one with the
    longest final piece.
    """
    codec = PieceCodec(model)

    def encode_slice(batch: pa.RecordBatch) -> list:
        ids = codec.encode(batch["text"])
        return [
            batch["doc_id"],
            ids,
            ids.value_lengths(),
            pc.equal(codec.decode(ids), batch["text"]),
        ]

    return map_text_slices(
        docs.select("doc_id", sanitize_text().alias("text")),
        encode_slice,
        f"doc_id {get_column_type(docs, 'doc_id')}, ids array<int>, n_pieces bigint, round_trip boolean",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` of each row, returning ``doc_id`` and ``text``.

    Null ``ids`` are treated as empty, control pieces are dropped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = PieceCodec(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
            ):
                yield [
                    batch["doc_id"][row_slice],
                    codec.decode(batch["ids"][row_slice]),
                ]

    df = encoded.select("doc_id", coalesce("ids", F.array()).alias("ids"))
    return map_batches(
        df, decode_batches, f"doc_id {get_column_type(encoded, 'doc_id')}, text string"
    )
