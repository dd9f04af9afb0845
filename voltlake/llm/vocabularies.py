"""Load public tokenizer files once per worker. The file path must be readable from every executor."""

import base64
import functools
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from voltlake.llm.arrays import RaggedArray

REMEMBERED_WORDS = 600_000
WORD_BATCH_SIZE = 20_000

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def byte_symbols() -> list[str]:
    non_printable = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    return [
        chr(byte if byte in VISIBLE_BYTES else 0x100 + non_printable.index(byte))
        for byte in range(256)
    ]


def _find_merge_pair(token: str, ranks: dict[str, int]) -> tuple[str, str]:
    """Recover a token's BPE merge pair by applying all lower-ranked merges to its bytes."""
    parts = list(token)
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, ranks[token]), index)
            for index, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= ranks[token]:
            raise ValueError(
                f"the token of rank {ranks[token]} is no merge of two earlier ones"
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a Hugging Face ``.json`` tokenizer, or build one from a ``.tiktoken`` rank file.

    Rank files define no split pattern or special tokens, so the GPT-2 pattern is used without special tokens.
    """
    if path.endswith(".json"):
        return Tokenizer.from_file(path)
    if not path.endswith(".tiktoken"):
        raise ValueError(f"{path} is no .json, .tiktoken or .model file")
    symbols = byte_symbols()
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        "".join(symbols[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in lines
    }
    merges = [
        _find_merge_pair(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class WordEncoder:
    """Tokenizes each word independently, as if preceded by a space, and keeps a bounded cache of the results.

    Accepts a SentencePiece ``.model`` file or any file supported by :func:`load_tokenizer`. ``is_byte`` flags
    byte-fallback and unknown tokens, as opposed to tokens that represent whole characters.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            sp = SentencePieceProcessor(model_file=path)
            self._encode = functools.partial(sp.encode, num_threads=1)
            self.is_byte = np.array(
                [sp.is_byte(i) or sp.is_unknown(i) for i in range(sp.vocab_size())]
            )
        else:
            tokenizer = load_tokenizer(path)
            tokenizer.decoder = tokenizer.decoder or decoders.ByteLevel()
            self._encode = lambda words: [
                tokenizer.encode(f" {word}", add_special_tokens=False).ids
                for word in words
            ]
            self.is_byte = np.array(
                [
                    "�" in tokenizer.decode([i])
                    for i in range(tokenizer.get_vocab_size())
                ]
            )
        self._words = pa.array([], pa.large_string())
        self._tokens = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int64)

    def encode(self, words: pa.Array) -> RaggedArray:
        """Return the token IDs for an array of distinct words."""
        if len(self._words) > REMEMBERED_WORDS:
            top = np.argsort(-self._uses, kind="stable")[: REMEMBERED_WORDS * 2 // 3]
            self._words, self._tokens, self._uses = (
                self._words.take(top),
                self._tokens.take(top),
                self._uses[top],
            )
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + WORD_BATCH_SIZE].to_pylist()
            for i in range(0, len(misses), WORD_BATCH_SIZE)
        )
        encoded = [
            pa.array(self._encode(batch), self._tokens.type) for batch in batches
        ]
        self._words, self._tokens = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._tokens, *encoded])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[indices] += 1
        return RaggedArray.from_lists(self._tokens.take(indices))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
