import math
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_by_id,
    documents,
    generate_text,
    to_string_array,
    create_partitioned_df,
)
from voltlake.llm import vocabularies
from voltlake.llm.quality_rules import (
    DEFAULT_THRESHOLDS,
    DEFAULT_TOKENIZER,
    QualityThresholds,
    judge_quality,
    measure_fertility,
)
from voltlake.llm.queries import quality_verdicts
from voltlake.llm.recipe import read_corpus_table
from voltlake.llm.vocabularies import WordEncoder, tokenizer_path

# Both passages are synthetic test data.
ENGLISH = """The harbour was quiet when the first boats returned. Fishermen sorted their catch on the pier, while a
few early customers waited with baskets and argued about prices. By noon the market had moved to the square, where
farmers from the valley sold cheese, honey and apples. Nobody could remember a warmer October, and the older people
said that winter would make up for it."""
RUSSIAN = """Утром в гавани было тихо, когда вернулись первые лодки. Рыбаки разбирали улов на причале, а ранние
покупатели ждали с корзинами и спорили о ценах. К полудню рынок переехал на площадь, где крестьяне из долины
продавали сыр, мёд и яблоки. Никто не помнил такого тёплого октября, и старики говорили, что зима ещё возьмёт своё
и снега будет очень много."""


def test_counts_match_reference_sql(spark, corpus_dir):
    verdicts_df = quality_verdicts(spark, corpus_dir)
    assert_matches_corpus_sql(verdicts_df, "text_counts", corpus_dir)
    assert verdicts_df.where("kept AND base_failed").isEmpty()


def test_fertility_matches_per_word_encoding(spark):
    texts = [*EDGE_CASE_TEXTS, ENGLISH, RUSSIAN]
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(DEFAULT_TOKENIZER))
    for row in measure_fertility(documents(spark, texts)).collect():
        words = re.findall(r"[^ \t-\r]+", row.text or "")
        tokens = [token for word in words for token in tokenizer.encode(word)]
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert row.n_tokens == len(tokens)
        assert row.chars_per_token == pytest.approx(
            len("".join(words)) / max(len(tokens), 1)
        )
        assert row.byte_fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, tokens)) / max(len(tokens), 1)
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )
        if collisions := sum(math.perm(count, 2) for count in Counter(tokens).values()):
            assert row.collision_entropy == pytest.approx(
                -math.log2(collisions / math.perm(len(tokens), 2))
            )


def test_keeps_prose_and_rejects_noise_with_expected_reason(spark):
    rng = random.Random(3)
    # The noise samples are synthetic.
    hex_text = " ".join(rng.randbytes(6).hex() for _ in range(80))
    corrupted_text = " ".join(
        word + chr(0x1F900 + n) for n, word in enumerate(ENGLISH.split())
    )
    low_entropy_text = " ".join(
        rng.choices(
            "apple pear plum lemon orange melon cherry grape berry".split(), k=80
        )
    )
    rows = [
        (0, ENGLISH, "en"),
        (1, RUSSIAN, "en"),
        (2, ENGLISH, None),
        (3, hex_text, "en"),
        (4, corrupted_text, "en"),
    ]
    verdicts = collect_by_id(
        judge_quality(
            create_partitioned_df(
                spark,
                [*rows, (5, low_entropy_text), (6, " ".join(map(str, range(70))))],
            )
        )
    )
    assert [verdicts[n].script for n in range(3) if verdicts[n].kept] == [
        "Latin",
        "Cyrillic",
        "Latin",
    ]
    for doc_id, reason in enumerate(
        ["chars_per_token", "byte_fallback", "token_entropy", "script"], 3
    ):
        assert (
            reason in verdicts[doc_id].reasons
            and not verdicts[doc_id].kept
            and not verdicts[doc_id].base_failed
        )


def test_language_thresholds_override_script_thresholds(spark):
    docs = create_partitioned_df(spark, [(0, ENGLISH, "en"), (1, ENGLISH, "xx")])
    verdicts = collect_by_id(
        judge_quality(
            docs,
            bands=DEFAULT_THRESHOLDS | {"Latin/xx": QualityThresholds(9, 10, 1, 0)},
        )
    )
    assert (verdicts[0].reasons, verdicts[1].reasons) == ([], ["chars_per_token"])


def test_verdicts_agree_with_sample_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    agreement = Counter(
        row.kept == bool(row.quality)
        for row in verdicts_df.where("n_words >= 50").collect()
    )
    assert agreement[True] / agreement.total() > 0.93


def test_encoder_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_WORDS", 30)
    encoder = WordEncoder(tokenizer_path(DEFAULT_TOKENIZER))
    tokenizer = SentencePieceProcessor(tokenizer_path(DEFAULT_TOKENIZER))
    for seed in range(6):
        words = sorted(set(generate_text(seed, 40).split()))
        assert encoder.encode(
            to_string_array(words).cast("large_string")
        ).to_lists().to_pylist() == tokenizer.encode(words)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_byte_level_vocabulary_counts_partial_characters_as_fallback(spark, name):
    metrics = collect_by_id(
        measure_fertility(documents(spark, ["plain words", "𠀀"]), tokenizer_path(name))
    )
    assert (metrics[0].n_tokens, metrics[0].byte_fallback_share) == (2, 0)
    assert metrics[1].byte_fallback_share > 0.7
