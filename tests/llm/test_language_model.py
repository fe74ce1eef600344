"""Tests for the language model: exact counts, normalized probabilities and use of context."""

import math
import pickle
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from aerostrata.llm import maxent, queries, tables
from aerostrata.llm.language_model import ModelSize, score, train
from aerostrata.llm.lexicon import Lexicon, Words
from aerostrata.sinks.scratch import materialized
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_corpus,
    make_documents_df,
    generate_text,
)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def expected_unigram_stats(text: str | None, counts: Counter) -> tuple:
    doc_tokens = tokens(text)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    base_score = sum(
        math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
    )
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        pytest.approx(base_score),
    )


def generate_markov_text(rng: Random) -> str:
    """Generate synthetic text in which each word depends on the word two positions earlier."""
    word_ids = [rng.randrange(40), rng.randrange(40)]
    while len(word_ids) < 200:
        word_ids.append((word_ids[-2] * 7 + rng.randrange(2)) % 40)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_counts_are_exact_and_skip_gram_features_improve_held_out_scores(
    spark, tmp_path
):
    rng = Random(0)
    rows = [(doc_id, generate_markov_text(rng)) for doc_id in range(900)]
    rows += [(1000, "again " * 50_000), *EDGE_CASE_ROWS]
    held_out_ids = {
        row[0] for row in rows if row[0] is not None and crc32(b"%d" % row[0]) % 10 == 0
    }
    counts = Counter(
        token for row in rows if row[0] not in held_out_ids for token in tokens(row[1])
    )
    corpus_dir = write_corpus(tmp_path, "documents", make_documents_df(rows))
    results = queries.language_model_scores(spark, corpus_dir).collect()

    def sort_stats(stats) -> list:
        return sorted(stats, key=lambda row: (str(row[0]), row[1]))

    expected = [(row[0], *expected_unigram_stats(row[1], counts)) for row in rows]
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in results
    ]
    assert sort_stats(actual) == sort_stats(expected)
    assert all(
        row.train_tokens == counts.total() and -1e6 < row.score < 0 for row in results
    )
    assert {row.doc_id for row in results if row.held_out} == held_out_ids
    held_out_markov_rows = [row for row in results if row.held_out and row.doc_id < 900]
    assert all(row.score > 0.6 * row.base_score for row in held_out_markov_rows)


def test_probabilities_sum_to_one_when_most_words_are_rare():
    rng = Random(1)
    texts = [
        " ".join(rng.choices("abcde", [30, 9, 3, 2, 1], k=i % 4 // 3))
        for i in range(600)
    ]
    texts += ["once", "y" * 100]
    model_size = ModelSize(classes=2, hash_bits=8, frequent_words=2)
    model = train(make_documents_df(enumerate(texts)), rounds=1, size=model_size)
    assert model.vocabulary.frequent.to_pylist() == ["a", "b"]

    words, sequences = [*"abcde", "once", "y" * 100, "unknown"], [[""]]
    for _ in range(3):
        sequences.append(
            [f"{prefix} {word}" for prefix in sequences[-1] for word in words]
        )
    sequences = sum(sequences, [])
    results = sorted(score(make_documents_df(enumerate(sequences)), model).collect())
    assert 0.998 < sum(10**row.score for row in results) <= 1 + 1e-6
    counts = Counter(token for text in texts for token in tokens(text))
    assert [row[1:4] for row in results] == [
        expected_unigram_stats(text, counts) for text in sequences
    ]


@pytest.mark.parametrize("frequent_words", [2**18, 0])
def test_correct_next_word_scores_highest_given_context(frequent_words):
    num_pairs = 400
    texts = [f"a{i % num_pairs:03} b{i % num_pairs:03}" for i in range(num_pairs * 200)]
    model = train(
        make_documents_df(enumerate(texts)),
        size=ModelSize(frequent_words=frequent_words),
    )
    context_ids = range(0, num_pairs, 20)
    pairs = [
        f"a{context_id:03} b{target_id:03}"
        for context_id in context_ids
        for target_id in range(num_pairs)
    ]
    results = sorted(score(make_documents_df(enumerate(pairs)), model).collect())
    for context_id, scores in zip(
        context_ids, np.reshape([row.score for row in results], (-1, num_pairs))
    ):
        assert scores[context_id] > np.delete(scores, context_id).max() + math.log10(2)


def test_huffman_and_rank_trees_start_at_unigram_prior_and_stay_normalized():
    counts = np.repeat([1, 2, 50], [3000, 1500, 7])
    ids = np.arange(len(counts))
    contexts = np.full((2, len(counts)), 5)
    weights = np.random.default_rng(0).normal(size=(1024, 16)).astype(np.float32)
    rank_tree = maxent.RankTree(
        np.array([0, 3000, 4500, 4507]), np.array([0, 3000, 6000, 6350]), 16
    )
    for tree in (maxent.HuffmanTree.grow(counts, 16), rank_tree):
        untrained_probs = 10 ** maxent.log_probabilities(
            0 * weights, tree, ids, contexts
        )
        assert untrained_probs == pytest.approx(counts / counts.sum(), rel=1e-5)
        trained_probs = 10 ** maxent.log_probabilities(weights, tree, ids, contexts)
        assert trained_probs.sum() == pytest.approx(1)


def test_training_never_broadcasts_weights_and_collects_them_once(spark, monkeypatch):
    rng = Random(3)
    broadcast_sizes = []
    collected_dfs = []
    docs_df = make_documents_df(
        (doc_id, generate_markov_text(rng)) for doc_id in range(90)
    )
    original_broadcast = spark.sparkContext.broadcast
    original_to_local_iterator = type(docs_df).toLocalIterator

    def spy_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    def spy_to_local_iterator(df):
        collected_dfs.append(df)
        return original_to_local_iterator(df)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(type(docs_df), "toLocalIterator", spy_to_local_iterator)
    assert np.count_nonzero(train(docs_df, rounds=3).frequent.weights) > 20_000
    assert sum(broadcast_sizes) < 5_000 and len(collected_dfs) == 1


def test_weights_are_independent_of_batch_size_and_parallelism(
    spark, settings, monkeypatch
):
    rng = Random(4)
    model_size = ModelSize(hash_bits=12)
    docs_df = make_documents_df(
        (doc_id, generate_markov_text(rng)) for doc_id in range(400)
    )
    expected = train(docs_df, rounds=2, size=model_size).frequent.weights
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert np.array_equal(
        train(docs_df, rounds=2, size=model_size).frequent.weights, expected
    )


def test_rare_tokens_are_batched_and_batch_size_does_not_affect_weights(
    settings, monkeypatch
):
    rng = Random(5)
    model_size = ModelSize(hash_bits=12, frequent_words=0)
    materialized_dfs = {}
    docs_df = make_documents_df(
        (doc_id, generate_markov_text(rng)) for doc_id in range(600)
    )

    def spy_materialized(df, purpose):
        materialized_dfs[purpose] = materialized(df, purpose)
        return materialized_dfs[purpose]

    monkeypatch.setattr(tables, "materialized", spy_materialized)
    expected = train(docs_df, rounds=1, size=model_size).rare.weights
    assert materialized_dfs["rare-tokens"].count() < 600 * 200 / 50 and expected.any()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    assert np.array_equal(
        train(docs_df, rounds=1, size=model_size).rare.weights, expected
    )


@pytest.mark.parametrize("largest", [2, 14])
def test_scorer_matches_softmax_without_calling_exp_per_token(largest, monkeypatch):
    counts = np.arange(1, 17)
    weight_row = np.linspace(-largest, largest, 16, dtype=np.float32)
    unnormalized_probs = counts * np.exp(np.clip(3 * weight_row.astype(float), -30, 30))
    scorer = maxent.make_scorer(
        np.tile(weight_row, (64, 1)), maxent.HuffmanTree.grow(counts, 16)
    )
    monkeypatch.delattr(np, "exp")
    actual = scorer(np.arange(16), np.arange(32).reshape(2, 16))
    assert actual == pytest.approx(
        np.log10(unnormalized_probs / unnormalized_probs.sum()), abs=1e-6
    )


def test_lexicon_distinguishes_words_differing_only_in_last_byte_or_length():
    # Synthetic words on both sides of every length boundary where the lookup strategy changes.
    words = [
        "x" * length + suffix
        for length in range(20)
        for suffix in ("a", "\0", "é", "\x1f")
    ]
    words += [f"w{i}" for i in range(8000)]
    vocabulary = Random(6).sample(words, len(words) // 2)
    tokenized = Words.of(
        pa.array(["", " \t".join(words), "\n", "\v" + "\r\f".join(words)])
    )
    assert tokenized.bounds.tolist() == [0, 0, len(words), len(words), 2 * len(words)]
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    actual = Lexicon(pa.array(vocabulary)).places(tokenized)
    assert actual.tolist() == [word_to_index.get(word, -1) for word in 2 * words]


def test_texts_are_encoded_once_for_training_and_scoring(spark):
    rng = Random(7)
    rows_read = spark.sparkContext.accumulator(0)
    source_df = make_documents_df(
        (doc_id, generate_markov_text(rng)) for doc_id in range(30)
    ).select("doc_id", "text")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = source_df.mapInArrow(count_rows, source_df.schema)
    model_size = ModelSize(hash_bits=10, frequent_words=20)
    model = train(docs_df, rounds=2, size=model_size, held_out=docs_df["doc_id"] < 5)
    results = sorted(score(docs_df, model).collect())
    # Two scans: one to count the words and one to encode the texts.
    assert rows_read.value == 2 * 30 and model.vocabulary.tokens == 25 * 201
    assert np.array(results) == pytest.approx(
        np.array(sorted(score(source_df, model).collect()))
    )


def test_gradient_step_matches_reference_for_shared_and_unshared_weight_rows():
    rng, num_tokens = np.random.default_rng(8), 2000
    weights = maxent.zero_weights(8192, 16)
    update_counts = np.zeros(8192)
    weights[:] = rng.normal(size=weights.shape)
    row_indices = rng.integers(8192, size=(3, num_tokens))
    target_branches = rng.integers(16, size=num_tokens)
    exp_logits = np.exp(weights[row_indices].sum(axis=0, dtype=float))
    expected = weights.astype(float)
    gradient = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(16)[target_branches]
    )
    expected_counts = np.bincount(row_indices.ravel(), minlength=8192)
    np.subtract.at(
        expected,
        row_indices,
        gradient
        / (2 * np.sqrt(expected_counts + 16) + expected_counts)[row_indices, None],
    )
    maxent._apply_gradient_step(
        weights,
        update_counts,
        row_indices,
        np.zeros((num_tokens, 16), np.float32),
        target_branches,
    )
    assert np.allclose(weights, expected, rtol=0, atol=1e-5) and np.array_equal(
        update_counts, expected_counts
    )


def test_training_and_scoring_handle_empty_input():
    model = train(make_documents_df([]), rounds=1, size=ModelSize(hash_bits=8))
    assert score(make_documents_df([]), model).isEmpty()
    [row] = score(
        make_documents_df([(1, generate_text(Random(2), 3))]), model
    ).collect()
    assert row[:3] == (1, 4, 0) and -math.inf < row.score <= 0
