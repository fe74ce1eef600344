"""Test shard assignment against a global cumulative sum of record sizes."""

from collections import Counter
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aerostrata.llm import queries
from aerostrata.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset, get_final_plan


def test_shards_follow_cumulative_size_across_partitions(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    rows = [
        (rng.randrange(300), generate_text(rng, rng.randrange(99), "cc"))
        for _ in range(500)
    ]
    rows += [(77, "long " * 4000), *EDGE_CASE_ROWS]
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    records = [(doc_id, crc32(text), len(text) + 16) for doc_id, text in encoded]
    records.sort(
        key=lambda record: (-99 if record[0] is None else record[0], *record[1:])
    )
    total_size = sum(size for *_, size in records)
    offset = 0
    slots = Counter()
    expected = []
    for doc_id, checksum, size in records:
        shard = (2 * offset + size) * 40 // (2 * total_size)
        expected.append((doc_id, size, checksum, "bytes", shard, slots[shard], None))
        offset, slots[shard] = offset + size, slots[shard] + 1
    sharded_df = queries.sharding(
        spark, write_corpus(tmp_path, "documents", make_documents_df(rows))
    )
    assert to_multiset(sharded_df) == to_multiset(expected)
    assert not any(
        keyword in get_final_plan(sharded_df, capsys) for keyword in ("Python", "Arrow")
    )


def test_duplicate_rows_are_sharded_evenly_and_other_columns_are_preserved(tmp_path):
    docs_df = make_documents_df([(1, "same")] * 60).withColumn("SLOT", F.lit("old"))
    sharded_df = assign_shards(docs_df, 3, record_size())
    assert sharded_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    write_shards(sharded_df, 3, f"{tmp_path}/shards")
    tables = [pq.read_table(path) for path in tmp_path.glob("shards/shard=*/*.parquet")]
    assert [table["slot"].to_pylist() for table in tables] == [list(range(20))] * 3


def test_sharding_handles_empty_input_and_null_sizes():
    assert assign_shards(make_documents_df([]), 4, record_size()).isEmpty()
    null_size_df = assign_shards(
        make_documents_df([(1, None), (2, None)]), 4, F.length("text")
    )
    assert to_multiset(null_size_df, "doc_id", "shard", "slot") == to_multiset(
        [(1, 0, 0), (2, 0, 1)]
    )
