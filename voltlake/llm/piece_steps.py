"""Compute per-character token count deltas (steps) for a SentencePiece BPE model.

The model must use identity normalisation and byte fallback. It merges by score, and many pieces can share a score
(runs of spaces, for example), so there is no fixed merge order. However, a sequence of pieces is the encoding of
its text if and only if the same holds for every adjacent pair. The last piece of a prefix is therefore the one
that can follow the last piece of the preceding text, and ``count[i] = count[i - len(last[i])] + 1``.
"""

import functools
import re

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from voltlake.llm.arrays import RaggedArray

# SentencePiece's symbol for a space, which it also prepends to every text.
SPACE_MARK = "▁"
WORD_PATTERN = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*")

# A Unicode noncharacter. No piece contains it, so no merge can cross it.
BOUNDARY_SENTINEL = "\uffff"
# Text that any common normaliser would change.
NORMALIZATION_PROBE = " ﬁ①A  \t\xa0 "

MAX_CACHED_WORD_LENGTH = 64


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding. Unigram models do; BPE models do not."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2)[0])
    except (RuntimeError, IndexError):
        return False


class PieceStepEncoder:
    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            n
            for n in range(model.vocab_size())
            if not any(check(n) for check in reserved_checks)
        ]
        self._pieces = frozenset(model.id_to_piece(regular_ids))
        self._longest = max(map(len, self._pieces))
        error_conditions = {
            "is no byte-pair model": _supports_nbest(model),
            "normalises text": model.normalize(NORMALIZATION_PROBE)
            != f" {NORMALIZATION_PROBE}".replace(" ", SPACE_MARK),
            "does not fall back to bytes": not model.is_byte(
                model.encode(BOUNDARY_SENTINEL)[-1]
            ),
            "has pieces of several words": any(
                SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._pieces
            ),
            "has user-defined pieces": model.get_score(regular_ids).count(0) > 1,
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"{path} {' and '.join(errors)}")
        self._may_follow = functools.lru_cache(maxsize=200_000)(self._stay_apart)
        self._short_steps = functools.lru_cache(maxsize=200_000)(self._word_steps)

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        return self._model.encode(BOUNDARY_SENTINEL + prev_piece + piece)[
            -1
        ] == self._model.piece_to_id(piece)

    def _last_piece(self, word: str, end: int, last_pieces: list[str]) -> str:
        """Return the last piece of ``word[:end]``, or "" if its last character uses byte fallback."""
        for start in range(max(end - self._longest, 0), end):
            if (piece := word[start:end]) in self._pieces and self._may_follow(
                last_pieces[start], piece
            ):
                return piece
        return ""

    def _word_steps(self, word: str) -> bytes:
        last_pieces, counts = [""], [0]
        for end, character in enumerate(word, 1):
            piece = self._last_piece(word, end, last_pieces)
            last_pieces.append(piece)
            counts.append(
                counts[end - len(piece)] + 1
                if piece
                else counts[-1] + len(character.encode())
            )
        return np.diff(counts).astype(np.int8).tobytes()

    def _marked_steps(self, text: str) -> bytes:
        words = WORD_PATTERN.findall(f" {text}".replace(" ", SPACE_MARK))
        return b"".join(
            (
                self._short_steps(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self._word_steps(word)
            )
            for word in words
        )

    def steps(self, texts: RaggedArray) -> RaggedArray:
        """Return the token count delta for each character of each text.

        The prepended space mark is counted with the first character, so an empty text has no deltas.
        """
        rows = pa.array(
            [
                self._marked_steps(texts[row].tobytes().decode())
                for row in range(len(texts))
            ],
            pa.binary(),
        )
        prefixed = RaggedArray.from_bytes(rows, np.int8)
        deltas = prefixed.values.copy()
        mark_positions = prefixed.starts[prefixed.lengths > 1]
        deltas[mark_positions + 1] += deltas[mark_positions]
        return RaggedArray(
            np.delete(deltas, prefixed.starts),
            prefixed.offsets - np.arange(len(texts) + 1),
        )
