"""Group near-duplicate documents by SimHash, using a search with no false negatives.

The search uses covering LSH (Pagh, "Locality-sensitive Hashing without False Negatives"): each
table hashes the bits selected by one mask, and any set of `radius` bits is excluded by some mask.
Fingerprints are deduplicated first. Buckets too large for one task are split recursively with
covering masks over the bits where their members can still differ, which also preserves all pairs.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerostrata.llm.arrays import split_batches_by_bytes
from aerostrata.llm.components import union_edges, with_component_ids
from aerostrata.llm.tables import document_key, materialize_with_metric, stored
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.unions import union_by_name

_SEED = 42
_SLICE_BYTES = 2**22
# The number of hash tables doubles with each additional bit of radius.
_MAX_RADIUS = 6


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 1024
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, and the `document` and `group` keys per row.

    Fingerprints are connected if their Hamming distance is at most `radius`. `component_id` is the
    smallest `doc_id` in the connected component. `bucket_rows` limits the work per task and does
    not affect the result.

    Text that is null or has no words gets fingerprint 0 and is matched as usual. Rows with null
    ids are also matched; a component with only null ids has a null `component_id`. Duplicate rows
    each get a result, and empty input returns an empty result.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {_MAX_RADIUS}")
    fingerprints = stored(compute_fingerprints(docs, shingle_words), "fingerprints")
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = stored(
        nodes.agg(F.min("document.doc_id").alias("first_id")), "distinct-fingerprints"
    )
    edges = _find_edges(nodes.select("node"), radius, max(bucket_rows, 2**radius))
    labels = with_component_ids(nodes, edges)
    labels = labels.selectExpr("node AS fingerprint", "component_id", "root AS group")
    labelled = join_lookup(fingerprints, labels, ["fingerprint"], "inner")
    return labelled.select(
        "document.doc_id", "fingerprint", "component_id", "document", "group"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` group, with all columns.

    Exactly one row is kept even if several rows share that id or all ids in the group are null.
    """
    representatives = (
        find_near_duplicates(docs, shingle_words, radius)
        .filter("doc_id <=> component_id")
        .groupBy("group", "document")
        .count()
        .groupBy("group")
        .agg(F.min(F.struct("document", "count")).alias("first"))
        .select("first.*")
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    retained = join_lookup(
        keyed_docs, stored(representatives, "kept"), ["document"], "inner"
    )
    deduplicated = retained.filter("count > 1").dropDuplicates(["document"])
    return retained.filter("count = 1").unionByName(deduplicated).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `document` key and SimHash `fingerprint`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            packed = b"".join(
                _compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": np.frombuffer(packed, np.int64),
                }
            )

    texts = docs.select(
        document_key(), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    return texts.mapInArrow(
        hash_batches, texts.select("document").schema.add("fingerprint", "long")
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return unsigned masks extending `base_mask`; some mask excludes any `radius` other bits.

    Each free bit gets a non-zero code of `radius + 1` bits, and mask `v` selects the bits whose
    code has an odd dot product with `v`. For any `radius` codes, some `v` is orthogonal to all.
    """
    codes = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    bit_codes = [(bit, codes[i % len(codes)]) for i, bit in enumerate(free_bits)]
    return [
        base_mask | sum(bit for bit, code in bit_codes if (code & v).bit_count() % 2)
        for v in codes
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _signed_covering_masks(radius: int, base_mask: int) -> list[int]:
    """Return `covering_masks` as signed 64-bit integers for Spark."""
    return (
        np.array(covering_masks(radius, base_mask % 2**64), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _find_edges(nodes: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return edges that connect all fingerprints within Hamming distance `radius` of each other."""
    initial_masks = F.lit(_signed_covering_masks(radius, 0)).cast("array<long>")
    entries = nodes.withColumn("mask", F.explode(initial_masks))
    edge_dfs = []
    bucket_keys = ["mask", "bits"]
    is_oversized = F.col("count") > bucket_rows
    while True:
        entries = entries.withColumn("bits", F.expr("node & mask"))
        bucket_sizes = entries.groupBy(bucket_keys).count().filter("count > 1")
        collisions = join_lookup(entries, bucket_sizes, bucket_keys, "inner")
        # Masks depend only on the radius and depth, and each level halves the free bits.
        collisions, masks = materialize_with_metric(
            collisions, "buckets", F.collect_set(F.when(is_oversized, F.col("mask")))
        )
        edge_dfs.append(_find_spanning_edges(collisions.filter(~is_oversized), radius))
        if not masks:
            return union_by_name(edge_dfs)
        refined_masks = [
            {"mask": old, "finer": new}
            for old in masks
            for new in _signed_covering_masks(radius, old)
        ]
        refined_masks = F.broadcast(
            nodes.sparkSession.createDataFrame(pa.Table.from_pylist(refined_masks))
        )
        entries = collisions.filter(is_oversized).join(refined_masks, "mask")
        entries = entries.selectExpr("node", "finer AS mask").distinct()


def _find_spanning_edges(entries: DataFrame, radius: int) -> DataFrame:
    """Compare fingerprints within bounded-size buckets, emitting at most one edge per member."""

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            bucket_end = np.repeat(sizes.cumsum(), sizes)
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            left = np.arange(len(members))
            for offset in count(1):
                if not len(left := left[left + offset < bucket_end[left]]):
                    break
                diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
                matches = left[np.bitwise_count(diff_bits) <= radius]
                union_edges(
                    roots, node_indices[matches], node_indices[matches + offset]
                )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
            )

    buckets = entries.groupBy("mask", "bits").agg(
        F.collect_list("node").alias("members")
    )
    return buckets.select("members").mapInArrow(
        compare_buckets, "node long, other long"
    )
