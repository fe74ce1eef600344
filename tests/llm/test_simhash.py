"""Test SimHash near-duplicate clusters against brute-force pairwise Hamming distances."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from aerostrata.llm import queries
from aerostrata.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    component_ids,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return list(
        zip(
            ids,
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            component_ids(ids, edges),
        )
    )


def generate_near_duplicate_texts(seed: int, count: int) -> list[str]:
    """Generate chains of near-duplicates, each made by replacing one word of an earlier text."""
    rng = Random(seed)
    texts = [generate_text(rng, 150).split()]
    while len(texts) < count:
        texts.append(list(rng.choice(texts)))
        texts[-1][rng.randrange(150)] = generate_text(rng, 1)
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize("fixed", [0, covering_masks(3)[4], 2**64 - 32])
def test_any_three_free_bits_are_excluded_by_some_mask(fixed):
    masks = covering_masks(3, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(mask & fixed == fixed != mask for mask in masks)
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )


def test_corpus_clusters_match_brute_force(spark, tmp_path):
    rows = [
        *enumerate(generate_near_duplicate_texts(0, 80)),
        (500, generate_text(Random(1), 20_000)),
        *EDGE_CASE_ROWS,
    ]
    corpus_dir = write_corpus(tmp_path, "documents", make_documents_df(rows))
    assert to_multiset(queries.simhash_near_dedup(spark, corpus_dir)) == to_multiset(
        brute_force_simhash_dedup(rows)
    )


def test_splitting_oversized_buckets_preserves_clusters():
    rows = list(enumerate(generate_near_duplicate_texts(2, 120)))
    expected = [
        (doc_id, component) for doc_id, _, component in brute_force_simhash_dedup(rows)
    ]
    assert 5 < len({component for _, component in expected}) < 100
    clusters_df = find_near_duplicates(make_documents_df(rows), bucket_rows=0, radius=3)
    assert to_multiset(clusters_df, "doc_id", "component_id") == to_multiset(expected)


def test_deduplication_keeps_one_row_per_cluster():
    docs_df = make_documents_df(
        [(5, "a b"), (3, "A  b"), (3, "A  b"), (None, "x"), (None, "X"), (3, "y")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "a  b"), (None, "x"), (3, "y")]
    assert to_multiset(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(make_documents_df([])).isEmpty()
