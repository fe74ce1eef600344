"""Test sequence packing against the reference tokenizer and a brute-force subset-sum search."""

from collections import Counter
from itertools import accumulate, groupby, product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aerostrata.llm.packing import solve_subset_sum, pack, plan_bins, build_sequences
from aerostrata.llm.queries import packing_plan
from aerostrata.llm.token_pieces import token_pieces
from aerostrata.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    tokenizer_file,
)
from tests.support import to_multiset, make_df

# Fragments that a tokenizer might handle differently at a word boundary.
EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    *"\n\t\u00a0\u2003\u3000\u0085\x1c'é€😀",
    "a",
    "'s",
    "12",
    "<|endoftext|>",
]


def test_subset_sum_matches_brute_force():
    rng = Random(0)
    for _ in range(300):
        histogram = {length: rng.randrange(6) for length in rng.sample(range(1, 40), 3)}
        capacity = rng.randrange(80)
        sums = np.dot(
            list(product(*(range(count + 1) for count in histogram.values()))),
            list(histogram),
        )
        selected = solve_subset_sum(histogram, capacity)
        assert selected <= Counter(histogram)
        assert sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {length: 10**10 // (length + 200) for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 4 * 512
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(num_bins for _, num_bins in plan) <= 1.0001 * total_tokens / 512


def test_pieces_match_tokenizer_ids_and_are_packed_contiguously():
    rng = Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(300)))
        for _ in range(200)
    ]
    texts += [generate_text(rng, 60_000, "bb"), " a" * 2047, " a" * 2048, " a" * 4095]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected.append(
                (doc_id, piece, start, stop - start, crc32(ids[start:stop]))
            )
    actual = sorted(
        packing_plan(make_documents_df(rows)).collect(), key=lambda row: row[5:]
    )
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    for _, sequence_rows in groupby(actual, lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in sequence_rows))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= 2048
    assert actual[-1].sequence_id == sum(row.length for row in actual) // 2048


def test_word_is_encoded_once_regardless_of_adjacent_punctuation(monkeypatch):
    docs_df, encoded_words = make_documents_df([]), []

    def make_spy_cache(encode):
        return WordCache(lambda words: encoded_words.extend(words) or encode(words))

    monkeypatch.setattr("aerostrata.llm.token_pieces.WordCache", make_spy_cache)
    monkeypatch.setattr(type(docs_df), "mapInArrow", lambda df, func, schema: func)
    tokenize_batches = token_pieces(
        docs_df, tokenizer_file("byte_bpe_50k.json"), 2048, 0
    )
    list(
        tokenize_batches(
            [
                pa.record_batch(
                    {"doc_id": [1], "text": ["The gate, gate! gate.\nThe gate"]}
                )
            ]
        )
    )
    assert encoded_words == ["The", " gate", ",", "!", ".\n"]


def test_splitting_at_punctuation_preserves_ids_and_added_tokens(tmp_path):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens(["<role:user>"])
    tokenizer.save(tokenizer_path := str(tmp_path / "tokenizer.json"))
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        *'.,;:!?)"\n\n\r@[`{',
        "Z",
        "gate",
        "<role:user>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(1000)]
    actual = sorted(
        token_pieces(
            make_documents_df(enumerate(texts)), tokenizer_path, 2048, 0
        ).collect()
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected


def test_sequences_preserve_document_tokens_without_word_splitting():
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    texts = [generate_text(Random(i), i) for i in range(9)]
    sequences = build_sequences(
        pack(
            token_pieces(make_documents_df(enumerate(texts)), tokenizer_path, 64, 7), 64
        )
    ).collect()
    actual = {}
    for row in sequences:
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, map(list, pieces)))
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual == {
        doc_id: [*encoding.ids, 7] for doc_id, encoding in enumerate(encodings)
    }


def test_packing_handles_invalid_lengths_and_empty_input():
    schema = "doc_id long, piece int, length long, offset string"
    packed_df = pack(
        make_df(schema, [(1, 0, None), (2, 0, 0), (3, 0, 4), (3, 0, 4)]), 8
    )
    expected = [(1, None, None), (2, None, None), (3, 0, 0), (3, 0, 4)]
    assert to_multiset(packed_df, "doc_id", "sequence_id", "offset") == to_multiset(
        expected
    )
    with pytest.raises(ValueError, match="1 pieces are longer than 8"):
        pack(make_df(schema, [(1, 0, 99)]), 8)
    assert packing_plan(make_documents_df([])).isEmpty()
