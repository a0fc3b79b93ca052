"""Parse SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary (indexed by piece id, with spaces unescaped) and normalisation settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    by_merges: bool
    add_space: bool
    squeeze_spaces: bool

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: idx
            for idx, piece in enumerate(self.pieces)
            if self.kinds[idx] == piece_type
        }


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model, raising ``ValueError`` if it uses unsupported features."""
    pieces, trainer_spec, normaliser_spec = [], {}, {}
    for field_number, value in _fields(model_bytes):
        if field_number == 1:
            pieces.append(dict(_fields(value)))
        elif field_number in (2, 3):
            (trainer_spec if field_number == 2 else normaliser_spec).update(
                _fields(value)
            )
    piece_types = [piece.get(3, NORMAL) for piece in pieces]
    unsupported = {
        "a word or character model": trainer_spec.get(3, UNIGRAM) not in (UNIGRAM, BPE),
        "spaces as suffixes": trainer_spec.get(24),
        "a normalisation table": normaliser_spec.get(2),
        "unescaped spaces": not normaliser_spec.get(5, True),
        "user-defined or unused pieces": set(piece_types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if any(unsupported.values()):
        raise ValueError(
            f"not supported: {', '.join(filter(unsupported.get, unsupported))}"
        )
    return PieceModel(
        pieces=[piece[1].decode().replace(SPACE_MARK, " ") for piece in pieces],
        scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
        kinds=piece_types,
        by_merges=trainer_spec.get(3) == BPE,
        add_space=bool(normaliser_spec.get(3, True)),
        squeeze_spaces=bool(normaliser_spec.get(4, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos
