"""Test the five-stage corpus pipeline end to end. The email address in the data is synthetic."""

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from aerostrata.llm.tables import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset


def test_each_stage_output_propagates_downstream(spark):
    rng = Random(0)
    clean_texts = {
        n: generate_text(rng, 60, lang) for n, lang in enumerate(["aa", "bb"] * 4)
    }
    rows = [(n, text, ["aa", "bb"][n % 2]) for n, text in clean_texts.items()]
    rows += [
        (20, "你好世界 " * 9, None),
        (21, clean_texts[0], "aa"),
        (22, f"{clean_texts[2]} kamo\nzeze tayo", "aa"),
        # Too few distinct words for a line-level match, but enough repeats for identical SimHashes.
        (23, "kari " * 20_000 + "mo", "aa"),
        (24, "kari " * 20_000 + "shi", "aa"),
        (25, "mota kari jo@mail.example shinu", "aa"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes = docs_df.dtypes
    snapshots = [to_multiset(docs_df, "doc_id", "text")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, "unused"), name)
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        snapshots.append(to_multiset(docs_df, "doc_id", "text"))

    affected_ids = [
        to_multiset(row[:1] for row in (a - b).elements())
        for a, b in zip(snapshots, snapshots[1:])
    ]
    expected = [[20, 9001, 9002, 9003, None], [21, 22], [24, 9004], [25]]
    assert affected_ids == [to_multiset(zip(doc_ids)) for doc_ids in expected]
    assert snapshots[-1] - snapshots[0] == to_multiset(
        [(22, "zeze tayo"), (25, "mota kari <EMAIL> shinu")]
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    assert to_multiset(pieces_df.filter("piece = 0"), "doc_id") == to_multiset(
        docs_df, "doc_id"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, "documents", make_documents_df([]))
    )
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
