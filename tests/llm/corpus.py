"""Small corpora for the tests. All texts are made up, and some are damaged on purpose."""

import random
from collections.abc import Sequence
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows
from voltlake.sources.tables import create_literal_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = (
    "ba con de fi gal hu in jo ker lu mon ne or pra qui ro ses tion um ver".split()
)
COMMON_WORDS = "the of and to in is that for with as".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "?!",
    "\x00 nul\x00byte \x7f",
    "line\nline\n\n \n \nline\r\nline",
    "no break space\u0085next \x1cfile",
    "漢字だけの文章。😀😀 👩‍👩‍👧",
    "ΟΔΟΣ İstanbul éclair ǅ ß ﬁn",
    "a b c a b c a b c",
    "We'll see: they're 'LL <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> 2024",
    "ha " * 400,
    "z" * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [14, 1, 1])[0] for word in words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_partitioned_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with multiple partitions. Rows may omit trailing columns."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_partitioned_df(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_string_array(texts: Sequence[str | None]) -> pa.Array:
    return pa.array(texts, pa.string())


def assert_matches_corpus_sql(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(
            (files("voltlake.llm") / "sql" / f"{query_name}.sql").read_text()
        )
        assert_same_rows(
            actual_df.select(*[column[0] for column in result.description]).collect(),
            result.fetchall(),
        )
