"""Viterbi segmentation in a single pass, using an Aho-Corasick automaton over the vocabulary.

For a unigram model, the best path maximises the sum of piece scores. BPE scores are merge
priorities, so summing them is meaningless. The BPE encoding is the unique path in which no adjacent
pair would be merged differently, so for BPE the same search rejects all other transitions.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf

from noonhouse.llm.pieces.model import BYTE, NORMAL, UNKNOWN, PieceModel

NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 500_000


class Automaton:
    """Aho-Corasick automaton built on a trie of the pieces. State 0 is the root.

    ``failure`` links each state to its longest proper suffix in the trie, and ``output`` to its
    longest proper suffix that is a complete piece.
    """

    def __init__(self, ids: dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.piece = [NO_PIECE]
        for text, piece_id in ids.items():
            state = 0
            for char in text:
                state = self.children[state].setdefault(char, len(self.piece))
                if state == len(self.piece):
                    self.children.append({})
                    self.piece.append(NO_PIECE)
            self.piece[state] = piece_id
        self.failure, self.output = [0] * len(self.piece), [0] * len(self.piece)
        queue = deque(self.children[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.children[parent].items():
                suffix = self.failure[state] = self.step(self.failure[parent], char)
                self.output[state] = self.longest_piece(suffix)
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        """Return the next state after consuming ``char``."""
        while state and char not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(char, 0)

    def longest_piece(self, state: int) -> int:
        """Return the state of the longest piece ending at ``state``, or 0 if there is none."""
        return self.output[state] if self.piece[state] == NO_PIECE else state


class MergeRules(dict):
    """Cache mapping a pair of adjacent piece ids to whether BPE preserves both pieces.

    Entries are computed lazily on first lookup. The left id may be ``NO_PIECE``.
    """

    def __init__(self, model: PieceModel):
        self._pieces = model.pieces
        self._priority = {
            text: model.scores[idx] for text, idx in model.ids_of(NORMAL).items()
        }
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = self._stay_apart(*pair)
        return self[pair]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges in order and check that no cross-boundary merge comes first."""
        right_history = self._history(right_id)
        is_reachable = right_history[-1][1] == self._pieces[right_id]
        if left_id == NO_PIECE or not is_reachable:
            return is_reachable
        left_history = self._history(left_id)
        left_step = 0
        right_step = 0
        while True:
            (left_priority, _, last), (right_priority, first, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_priority = self._priority.get(last + first, -inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -inf:
                return True
            if left_priority >= right_priority:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge steps as (next merge priority, first symbol, last symbol)."""
        if piece_id not in self._histories:
            steps, symbols = [], list(self._pieces[piece_id])
            while not steps or steps[-1][0] > -inf:
                priorities = [
                    *(self._priority.get(a + b, -inf) for a, b in pairwise(symbols)),
                    -inf,
                ]
                idx = priorities.index(max(priorities))
                steps.append((priorities[idx], symbols[0], symbols[-1]))
                symbols[idx : idx + 2] = ["".join(symbols[idx : idx + 2])]
            self._histories[piece_id] = steps
        return self._histories[piece_id]


class Segmenter:
    """Viterbi segmenter for a SentencePiece model."""

    def __init__(self, model: PieceModel):
        normal_vocab = model.ids_of(NORMAL)
        byte_vocab = model.ids_of(BYTE)
        self.unknown_id = model.kinds.index(UNKNOWN)
        self._automaton = Automaton(normal_vocab)
        self._rules = MergeRules(model) if model.by_merges else None
        self._scores = [-1.0] * len(model.scores) if model.by_merges else model.scores
        self._lengths = list(map(len, model.pieces))
        self._characters = {text for text in normal_vocab if len(text) == 1}
        self._unknown_score = (
            min(self._scores[idx] for idx in normal_vocab.values()) - _UNKNOWN_PENALTY
        )
        self._byte_ids = (
            [byte_vocab[f"<0x{byte:02X}>"] for byte in range(256)]
            if byte_vocab
            else None
        )

    def segment(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of the best segmentation of each text.

        Out-of-vocabulary characters fall back to byte pieces or the unknown id. The search state
        at a position depends only on the preceding characters, so it is reused for the prefix
        shared with the previous text. Sorted input is therefore fastest.
        """
        automaton = self._automaton
        rules = self._rules
        scores = self._scores
        piece_by_state = automaton.piece
        output_links = automaton.output
        lengths = self._lengths
        best_scores = [0.0]
        backpointers = [NO_PIECE]
        states = [0]
        prev_text = ""
        for text in texts:
            end = _common_prefix_length(prev_text, text)
            del best_scores[end + 1 :], backpointers[end + 1 :], states[end + 1 :]
            for char in text[end:]:
                end += 1
                max_score = (
                    -inf
                    if char in self._characters
                    else best_scores[-1] + self._unknown_score
                )
                best_piece_id = NO_PIECE
                states.append(automaton.step(states[-1], char))
                match = automaton.longest_piece(states[-1])
                while match:
                    piece_id = piece_by_state[match]
                    start = end - lengths[piece_id]
                    score = best_scores[start] + scores[piece_id]
                    if score > max_score and (
                        rules is None or rules[backpointers[start], piece_id]
                    ):
                        max_score, best_piece_id = score, piece_id
                    match = output_links[match]
                best_scores.append(max_score)
                backpointers.append(best_piece_id)
            prev_text = text
            yield self._path(text, backpointers)

    def _path(self, text: str, backpointers: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            if backpointers[end] != NO_PIECE:
                ids.append(backpointers[end])
                end -= self._lengths[backpointers[end]]
                continue
            end -= 1
            if self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                ids.append(self.unknown_id)
        return ids[::-1]


def _common_prefix_length(left: str, right: str) -> int:
    length = 0
    for left_char, right_char in zip(left, right):
        if left_char != right_char:
            break
        length += 1
    return length
