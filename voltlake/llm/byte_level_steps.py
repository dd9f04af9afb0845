"""Per-character token count deltas (steps) for whitespace-preserving byte-level tokenizers such as GPT-2's.

A prefix is pre-tokenized like the full text, with its last pre-token truncated, except in three cases.
The last character of a whitespace run is split off only when a word follows. An incomplete contraction, such as
the start of 'll, is two pre-tokens. An incomplete special token is treated as ordinary text.
"""

import functools
import re
from itertools import permutations, zip_longest

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from voltlake.llm.arrays import RaggedArray, lengths_to_offsets
from voltlake.llm.prefix_bpe import PrefixCounter


def is_byte_level(config: dict) -> bool:
    """Return whether a tokenizer config uses byte-level BPE on unmodified text and matches special tokens literally."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["model"].get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            inner["content"] in outer["content"]
            for inner, outer in permutations(added_tokens, 2)
        )
    )


class ByteLevelStepEncoder:
    def __init__(self, config: dict):
        special_pattern = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._counter = PrefixCounter(config["model"])
        self._tail_tokens = functools.lru_cache(maxsize=1000)(self._tokens)

    def _pieces(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _tokens(self, text: str) -> int:
        return int(self._counter.steps(self._pieces(text)).values.sum())

    def _steps(self, texts: RaggedArray) -> RaggedArray:
        # ``tails`` holds (start offset, text) for prefix endings that pre-tokenize differently from the full text.
        pre_tokens = []
        tails = []
        special_spans = []
        offsets = [0]
        pos = 0
        for row in range(len(texts)):
            parts = self._special.split(texts[row].tobytes().decode())
            for plain_text, special_token in zip_longest(
                parts[::2], parts[1::2], fillvalue=""
            ):
                previous = ""
                for pre_token in self._pieces(plain_text + special_token[:-1]):
                    if previous.isspace() and pre_token[0].isspace():
                        tails.append((pos - len(previous), previous + pre_token[0]))
                    elif pre_token[0] == "'" and len(pre_token) == 3:
                        tails.append((pos, pre_token[:2]))
                    pre_tokens.append(pre_token)
                    previous, pos = pre_token, pos + len(pre_token)
                if special_token:
                    pre_tokens.append(special_token[-1])
                    special_spans.append((pos + 1 - len(special_token), pos))
                    pos += 1
            offsets.append(pos)

        base_counts = lengths_to_offsets(self._counter.steps(pre_tokens).values)
        prefix_counts = base_counts.copy()
        for start, tail in tails:
            prefix_counts[start + len(tail)] = base_counts[start] + self._tail_tokens(
                tail
            )
        steps = np.diff(prefix_counts)
        for start, last in special_spans:
            steps[last] = prefix_counts[start] + 1 - prefix_counts[last]
        return RaggedArray(steps.astype(np.int8), np.array(offsets))

    def steps(self, texts: RaggedArray) -> RaggedArray:
        """Return the per-character token count deltas for each text."""
        return RaggedArray.concatenate(
            [self._steps(texts.part(rows)) for rows in texts.pieces()]
        )
