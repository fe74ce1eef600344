"""Tests for line deduplication against a brute-force pairwise comparison."""

from fractions import Fraction
from random import Random

import pytest

from aerostrata.llm import tables
from aerostrata.llm.line_dedup import remove_duplicate_lines, find_duplicate_lines
from aerostrata.sinks.scratch import materialized
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import to_multiset


def brute_force_line_dedup(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: row[0] or -99
    ):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = set(line.lower().encode().split())
            if not tokens or all(
                len(tokens & seen) < threshold * len(tokens | seen)
                for seen in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        deduped_text = text and "\n".join(retained_lines)
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[row[:2]] for row in rows]


def generate_near_duplicate_lines(rng: Random) -> list[str]:
    """Generate groups of lines of varied length, with similarities above and below the thresholds."""
    lines = []
    for num_words in [1, 2, 4, 5, 8, 9, 10, 20, 40, 62, 66, 80, 300] * 2:
        variants = [generate_text(rng, num_words).split()]
        for _ in range(14):
            words = [word for word in rng.choice(variants) if rng.random() > 0.06]
            variants.append(
                words + generate_text(rng, rng.randint(0, 1 + num_words // 7)).split()
            )
        lines += [" ".join(rng.sample(words, len(words))) for words in variants]
    return rng.sample(lines, len(lines))


@pytest.mark.parametrize(("threshold", "counters"), [("0.8", 4096), ("0.5", 3)])
def test_removes_exactly_the_lines_matching_an_earlier_line(threshold, counters):
    rng = Random(threshold)
    lines = generate_near_duplicate_lines(rng)
    long_line = " ".join(f"w{i}" for i in range(20_000))
    rows = [(i + 1, "\n".join(lines[i::40])) for i in range(40)]
    rows += [
        (50, f"{long_line}\n\n{long_line} more"),
        (51, lines[0].upper() + "\t"),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = remove_duplicate_lines(
        make_documents_df(rows), float(threshold), counters
    )
    actual = to_multiset(deduped_df, "row.doc_id", "text", "n_lines", "n_removed")
    assert actual == to_multiset(brute_force_line_dedup(rows, Fraction(threshold)))


def test_large_near_duplicate_group_avoids_all_pairs_join_and_python_udfs(
    monkeypatch, settings, capsys
):
    template = generate_text(Random(1), 30)
    materialized_dfs = {}

    def explain_and_materialize(df, purpose):
        df.explain()
        materialized_dfs[purpose] = materialized(df, purpose)
        return materialized_dfs[purpose]

    monkeypatch.setattr(tables, "materialized", explain_and_materialize)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = make_documents_df(
        (doc_id, f"{template} page{doc_id}") for doc_id in range(600)
    )
    deduped_df = remove_duplicate_lines(docs_df, counters=4096)
    assert to_multiset(deduped_df.where("n_removed = 0"), "row.doc_id") == {(0,): 1}
    assert materialized_dfs["entries"].where("NOT crowded").count() < 60
    deduped_df.explain()
    plans = capsys.readouterr().out
    assert not any(
        keyword in plans
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "Loop")
    )
    # Projecting the word counters as a column would copy them into every row.
    assert "AS levels" not in plans


def test_shared_line_is_kept_once_across_texts_with_same_id():
    deduped_df = remove_duplicate_lines(
        make_documents_df([(1, "a b\nc"), (1, "b a\nd")]), counters=16
    )
    assert to_multiset(deduped_df, "n_removed") == {(0,): 1, (1,): 1}


def test_counting_and_ranking_share_one_scan(spark):
    rows = [(1, "a b c d e"), (2, "a b c d"), (3, "f g")]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = make_documents_df(rows).select("doc_id", "text")
    duplicates_df = find_duplicate_lines(
        docs_df.mapInArrow(count_rows, docs_df.schema), counters=16
    )
    assert to_multiset(duplicates_df, "at.document.doc_id") == {(2,): 1}
    # The second scan fetches the few candidate lines that need verification.
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize("threshold", ["0.8", "0.25", "1"])
def test_finds_longest_possible_match_for_each_line_length(threshold):
    rows = []
    for length in range(1, 140):
        max_match_length = int(length / Fraction(threshold))
        for extra in (0, 1):
            words = [f"w{length}.{extra}.{i}" for i in range(max_match_length + extra)]
            pair = [" ".join(words[:length]), " ".join(words)]
            rows.append(
                (2 * length + extra, "\n".join(pair if length % 2 else pair[::-1]))
            )
    deduped_df = remove_duplicate_lines(
        make_documents_df(rows), float(threshold), counters=4096
    )
    actual = to_multiset(deduped_df, "row.doc_id", "text", "n_lines", "n_removed")
    assert actual == to_multiset(brute_force_line_dedup(rows, Fraction(threshold)))


def test_prefixes_have_no_nulls_and_positions_fit_int64_for_any_line_length(
    monkeypatch,
):
    schemas, rows = {}, []

    def spy_materialized(df, purpose):
        schemas[purpose] = df.schema
        return materialized(df, purpose)

    monkeypatch.setattr(tables, "materialized", spy_materialized)
    # Words unique to a line are its rarest, so they sort before the first shared word.
    for num_unique in (63, 64, 65, 130):
        shared_words = [f"s{num_unique}.{i}" for i in range(8 * num_unique)]
        for side in (0, 1):
            unique_words = [f"w{num_unique}.{side}.{i}" for i in range(num_unique)]
            rows.append((2 * num_unique + side, " ".join(shared_words + unique_words)))
    actual = to_multiset(
        remove_duplicate_lines(make_documents_df(rows)), "row.doc_id", "n_removed"
    )
    assert actual == {(doc_id, doc_id % 2): 1 for doc_id, _ in rows}
    assert not schemas["lines"]["prefix"].dataType.containsNull
    assert schemas["places"]["places"].dataType.typeName() == "long"


def test_empty_input_returns_no_rows():
    assert remove_duplicate_lines(make_documents_df([]), counters=16).isEmpty()
