import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_rows, create_partitioned_df
from tests.support import (
    executed_plan,
    collect_sorted_rows,
    session_settings,
    collect_sorted_values,
)
from voltlake.llm.queries import shard_assignment
from voltlake.llm.sharding import (
    Permutation,
    assign_shards,
    row_number_at,
    write_shards,
)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 4097])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=7)
    permuted_df = spark.range(size).withColumn("to", permutation.apply(F.col("id")))
    rows = collect_sorted_rows(
        permuted_df.withColumn("back", permutation.invert(F.col("to")))
    )
    assert (
        sorted(permuted_id for _, permuted_id, _ in rows)
        == [restored_id for _, _, restored_id in rows]
        == list(range(size))
    )


def test_permutation_shuffles_uniformly_at_trillion_row_scale(spark):
    permutation = Permutation(10**12 + 7)
    permuted_df = spark.range(4000).withColumn("to", permutation.apply(F.col("id")))
    assert permuted_df.where(permutation.invert(F.col("to")) != F.col("id")).isEmpty()
    assert abs(permuted_df.corr("id", "to")) < 0.06
    assert (
        min(
            Counter(
                permuted_id * 10 // permutation.size
                for permuted_id in collect_sorted_values(permuted_df, "to")
            ).values()
        )
        > 320
    )


def test_shards_are_balanced_and_slots_are_contiguous(spark, corpus_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(corpus_dir, "documents")
    }
    sharded_df = shard_assignment(spark, corpus_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == expected
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(position, 8) for position in range(len(texts))
    ]
    assert not re.search("Python|Arrow", executed_plan(sharded_df))


def test_shard_assignment_depends_on_seed_not_partitioning(spark, tmp_path):
    docs = create_partitioned_df(
        spark, [(n % 90, str(n % 7)) for n in range(200)] + [(None, None)] * 100
    )
    docs = docs.withColumns(
        {"slot": F.lit("old"), "row": F.create_map(F.lit(1), F.lit(2))}
    )
    sharded_df = assign_shards(docs, 3)
    columns = ("shard", "slot", "doc_id", "text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(
            assign_shards(docs.repartition(7), 3), *columns
        ) == collect_sorted_rows(sharded_df, *columns)
    assert collect_sorted_rows(
        assign_shards(docs, 3, seed=1), *columns
    ) != collect_sorted_rows(sharded_df, *columns)
    assert sharded_df.where(
        row_number_at(F.col("shard"), F.col("slot"), 300, 3) != F.col("row_number")
    ).isEmpty()

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ] == list(range(100))
