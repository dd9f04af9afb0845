import base64
import functools
import random
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    to_string_array,
)
from tests.support import collect_sorted_rows
from voltlake.llm.arrays import RaggedArray
from voltlake.llm.queries import COUNTING_TOKENIZER, document_token_counts
from voltlake.llm.recipe import read_corpus_table
from voltlake.llm.token_counts import (
    TokenStepEncoder,
    count_tokens,
    step_encoder,
    truncate_to_budget,
    with_prefix_tokens,
)
from voltlake.llm.vocabularies import tokenizer_path

COUNTING_TOKENIZER_PATH = tokenizer_path(COUNTING_TOKENIZER)
BYTE_LEVEL_PATH = tokenizer_path("byte_bpe_50k.json")
WHITESPACE_PRESERVING_TOKENIZERS = [
    "byte_bpe_50k.json",
    "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k.model",
]
# GPT-2's pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"aelrstvLR'!.-<|>1 \n ̣́각İΣé漢😀",
    "'ll",
    "'re",
    "<|endoftext|>",
    "ing",
]
WHITESPACE_FRAGMENTS = [
    "  ",
    "\n\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    " " * 15,
    "▁",
    "<s>",
]


@pytest.fixture(scope="module", params=WHITESPACE_PRESERVING_TOKENIZERS)
def space_keeping_path(request: pytest.FixtureRequest) -> str:
    return tokenizer_path(request.param)


@functools.cache
def library_encoder(path: str) -> Callable:
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if path.endswith(".json"):
        return functools.partial(
            Tokenizer.from_file(path).encode, add_special_tokens=False
        )
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_token_count(text: str | None, path: str = COUNTING_TOKENIZER_PATH) -> int:
    return len(library_encoder(path)(text or ""))


def assert_prefix_counts_match(
    texts: list[str], path: str = COUNTING_TOKENIZER_PATH
) -> None:
    steps = step_encoder(path).steps(RaggedArray.from_bytes(to_string_array(texts)))
    for index, text in enumerate(texts):
        assert np.cumsum(steps[index]).tolist() == [
            reference_token_count(text[: end + 1], path) for end in range(len(text))
        ], text


def test_counts_match_reference_tokenizer(spark, corpus_dir):
    texts = sorted(
        (row["doc_id"], row["text"] or "") for row in read_rows(corpus_dir, "documents")
    )
    expected = [
        (doc_id, len(text.encode()), count := reference_token_count(text), count > 2048)
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(document_token_counts(spark, corpus_dir)) == expected


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_prefix_counts_for_arbitrary_text(texts):
    assert_prefix_counts_match(texts)


def test_prefix_counts_for_random_and_long_words():
    rng = random.Random(2)
    vocabulary = Tokenizer.from_file(COUNTING_TOKENIZER_PATH).get_vocab()
    subwords = [
        token.removesuffix("</w>") for token in rng.sample(sorted(vocabulary), 3000)
    ]
    random_words = ["".join(rng.choices(subwords, k=3)) for _ in range(1000)]
    char_runs = [
        "".join(rng.choices(alphabet, k=30))
        for alphabet in ("ah", "o", "!.", "-=", "😀😂")
        for _ in range(80)
    ]
    long_words = [
        "a" * 400,
        "".join(subwords[:100]),
        "é" + "".join(subwords[100:200]),
        "<|endoftext|>" * 60,
    ]
    assert_prefix_counts_match(random_words + char_runs + long_words)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS + WHITESPACE_FRAGMENTS)
            | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_whitespace_preserving_prefix_counts_for_arbitrary_text(
    space_keeping_path, texts
):
    assert_prefix_counts_match(texts, space_keeping_path)


def test_whitespace_preserving_prefix_counts_for_random_text_and_long_runs(
    space_keeping_path,
):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(FRAGMENTS + WHITESPACE_FRAGMENTS, k=15)) for _ in range(600)
    ]
    long_runs = [
        " " * 300 + "a",
        "\n" * 301 + "we'll",
        "a" * 400,
        " <|endoftext|>" * 30,
        generate_text(1, 150),
        "",
    ]
    assert_prefix_counts_match(random_texts + long_runs, space_keeping_path)


def test_whitespace_preserving_counts_match_reference_tokenizer(
    spark, corpus_dir, space_keeping_path
):
    rows = read_rows(corpus_dir, "documents")
    expected = sorted(
        (row["doc_id"], reference_token_count(row["text"], space_keeping_path))
        for row in rows
    )
    counts_df = count_tokens(
        read_corpus_table(spark, corpus_dir, "documents"), space_keeping_path
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, *WHITESPACE_PRESERVING_TOKENIZERS]
)
def test_truncates_to_token_budget_using_stored_counts(spark, name):
    path = tokenizer_path(name)
    texts = [
        text and text[:200]
        for text in [*EDGE_CASE_TEXTS, *(generate_text(seed, 30) for seed in range(20))]
    ]
    counts_df = count_tokens(documents(spark, texts), path).withColumn(
        "budget", F.nullif("doc_id", F.lit(20))
    )
    for row in with_prefix_tokens(
        truncate_to_budget(counts_df, F.col("budget")), 25
    ).collect():
        text = row.text or ""
        max_length = max(
            end
            for end in range(len(text) + 1)
            if reference_token_count(text[:end], path) <= (row.budget or 0)
        )
        assert (row.kept_text, row.kept_tokens) == (
            text[:max_length],
            reference_token_count(text[:max_length], path),
        )
        assert row.prefix_tokens == reference_token_count(text[:25], path)


def test_per_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="drops white space"):
        TokenStepEncoder(BYTE_LEVEL_PATH)


def test_rejects_unknown_tokenizer_file_extension():
    with pytest.raises(ValueError, match="no .json, .tiktoken or .model file"):
        step_encoder("vocabulary.txt")


# Each protobuf field overrides one setting when appended to a serialized model.
@pytest.mark.parametrize(
    ("override", "complaint"),
    [
        (b"\x12\x02\x18\x01", "is no byte-pair model"),
        (b"\x1a\x02\x20\x01", "normalises text"),
    ],
    ids=["unigram", "trimming"],
)
def test_rejects_unsupported_sentencepiece_model(tmp_path, override, complaint):
    model_path = tmp_path / "altered.model"
    model_path.write_bytes(
        Path(tokenizer_path("piece_bpe_32k.model")).read_bytes() + override
    )
    with pytest.raises(ValueError, match=complaint):
        step_encoder(str(model_path))
