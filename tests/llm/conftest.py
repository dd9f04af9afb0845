import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    create_partitioned_df,
    write_tables,
)

BENCHMARK_ITEMS = [
    (2, generate_text(900, 30)),
    (10, generate_text(900, 14)),
    (7, "漢字だけの文章。😀😀"),
    (8, "B, c; A"),
    (9, None),
    (11, "..."),
]
AUXILIARY_TABLES = {
    "benchmark": (
        "item_id bigint, text string",
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]],
    ),
    "labels": (
        "doc_id bigint, quality int",
        [(n, None if n == 20 else int(n >= len(EDGE_CASE_TEXTS))) for n in range(99)],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    ),
}


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60 + 9 * seed) for seed in range(30)),
        generate_text(50, 40_000),
    ]
    texts += [
        generate_text(3, 87),
        replace_random_words(generate_text(29, 321), 1, 1),
        f"{generate_text(60, 70)} {generate_text(900, 30).upper()} {generate_text(61, 9)}",
    ]
    rows = [
        (n, text, ("en", None)[n % 2], ("b", "B", "é", None, "b")[n % 5])
        for n, text in enumerate(texts)
    ]
    auxiliary_dfs = {
        name: create_partitioned_df(spark, rows, schema)
        for name, (schema, rows) in AUXILIARY_TABLES.items()
    }
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=create_partitioned_df(spark, rows),
        **auxiliary_dfs,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    auxiliary_dfs = {
        name: create_partitioned_df(spark, [], schema)
        for name, (schema, _) in AUXILIARY_TABLES.items()
    }
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=create_partitioned_df(spark, []),
        **auxiliary_dfs,
    )


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
