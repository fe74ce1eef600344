"""Tests for language identification on held-out texts in synthetic languages."""

from random import Random
from string import ascii_lowercase
from zlib import crc32

from aerostrata.llm import queries
from aerostrata.llm.language_id import (
    filter_known_languages,
    learn_prototypes,
    predict_language,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset


def test_classifies_held_out_texts_without_label_leakage(spark, tmp_path):
    rng, rows, expected = Random(0), [], []
    for doc_id in range(200):
        lang = rng.choice(list(SYLLABLES))
        held_out = crc32(b"%d" % doc_id) % 4 == 2
        text = generate_text(rng, rng.randint(2, 40) if doc_id else 200_000, lang)
        rows.append((doc_id, text.title(), "wrong" if held_out else lang))
        expected.append((doc_id, held_out, lang))
    rows += [(300, "12 ½ _😀"), *EDGE_CASE_ROWS]
    corpus_dir = write_corpus(tmp_path, "documents", make_documents_df(rows))
    results = queries.language_id(spark, corpus_dir).collect()
    assert to_multiset(
        row[:3] for row in results if row.doc_id in range(200)
    ) == to_multiset(expected)
    edge_case_predictions = [
        (row.doc_id, row.lang_pred) for row in results if row.doc_id not in range(200)
    ]
    undetermined = [(doc_id, "und") for doc_id in (300, 9001, 9002, 9003, None)]
    identified = [(None, "aa"), (9004, "aa"), (9004, "aa"), (9004, "bb"), (-7, "aa")]
    assert to_multiset(edge_case_predictions) == to_multiset(undetermined + identified)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in results
    )


def test_prediction_depends_on_letter_order_and_breaks_ties_alphabetically(spark):
    training_rows = [(1, "abc", "up"), (2, "cba", "down"), (3, "abc", "also")]
    prototypes = learn_prototypes(make_documents_df(training_rows))
    docs_df = make_documents_df(
        [(1, "(ABC!)"), (2, "cba"), (3, "你好世界" * 4), (4, "x"), (5, None)]
    )
    predictions = (
        docs_df.select(predict_language(spark, prototypes).alias("it"))
        .select("it.*")
        .collect()
    )
    assert predictions[:2] == [("also", 1), ("down", 1)]
    filtered_df = filter_known_languages(docs_df, prototypes)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df, "doc_id"
    ) == to_multiset([(1,), (2,), (4,)])


def test_filter_drops_unknown_language_in_same_script_and_keeps_clean_texts():
    rng = Random(1)
    # A synthetic language that shares a syllable with a training language, plus random gibberish.
    syllables = "ka ro mi sha tu ne zo ya".split()
    unknown_lang_texts = [
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        for num_words in (30, 100, 1000)
    ]
    gibberish = " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(300))
    training_rows = [
        (i, generate_text(rng, 10 + i, lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    prototypes = learn_prototypes(
        make_documents_df([*training_rows, (0, gibberish, "aa"), (0, gibberish, "bb")])
    )
    clean_texts = [
        generate_text(rng, num_words, lang)
        for num_words in (1, 4, 8, 50, 3000)
        for lang in ("aa", "bb")
    ]
    filtered_df = filter_known_languages(
        make_documents_df(enumerate([*clean_texts, *unknown_lang_texts, gibberish])),
        prototypes,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )


def test_handles_empty_training_set(spark):
    empty_prototypes = learn_prototypes(make_documents_df([]))
    docs_df = make_documents_df([(1, "words"), (2, "123")])
    assert to_multiset(
        docs_df.select(predict_language(spark, empty_prototypes)["lang"])
    ) == {("und",): 2}
    assert to_multiset(filter_known_languages(docs_df, empty_prototypes), "doc_id") == {
        (1,): 1
    }
