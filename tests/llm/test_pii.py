"""Test PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import re
from hashlib import sha256
from random import Random

from aerostrata.llm import queries
from aerostrata.llm.pii import detect_pii, redact
from aerostrata.llm.pii_rules import RULES, find_identifier_candidates
from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus, make_documents_df
from tests.support import to_multiset, make_df

FRAGMENTS = [
    *"ab_%+-.@.@ ()é😀",
    *[
        "x@y.z",
        "1.2.3.4",
        "256",
        "0007",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "٣",
        "9",
    ],
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    return {
        pii_type: [
            match.span() for match in re.finditer(pattern, text) if is_valid(match[0])
        ]
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
    }


def generate_fuzz_texts(count: int) -> list[str]:
    rng = Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def test_rules_match_reference_regexes():
    for text in generate_fuzz_texts(5000):
        assert {
            pii_type: list(rule(text)) for pii_type, rule in RULES.items()
        } == find_reference_spans(text)


def test_long_near_matches_do_not_take_quadratic_time():
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000,
        "+1" + " " * 300_000,
        "a@" * 150_000,
    ):
        assert not any(list(rule(text)) for rule in RULES.values())
        assert len(list(find_identifier_candidates(text, []))) <= 1


def test_candidates_exclude_words_dates_and_already_matched_spans():
    text = "Call 020 7946 0958, or @jo_doe42. On 2025-03-01 at 1234.50 for a@b.example and x1."
    candidates = [
        text[start:end]
        for start, end in find_identifier_candidates(text, list(RULES["email"](text)))
    ]
    assert candidates == ["020 7946 0958", "@jo_doe42"]


def test_corpus_digests_match_reference(spark, tmp_path):
    rows = [
        *enumerate(generate_fuzz_texts(200)),
        (500, "😀 word " * 50_000 + "x@y.z"),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text, *_ in rows:
        spans = find_reference_spans(text or "")
        serialized = ",".join(
            f"{pii_type}:{start}:{end}"
            for pii_type in spans
            for start, end in spans[pii_type]
        )
        digest = sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *map(len, spans.values()), digest, serialized))
    pii_df = queries.personal_data(
        spark, write_corpus(tmp_path, "documents", make_documents_df(rows))
    )
    rule_matches = (
        (*row[:-1], re.sub(",?identifier.*", "", row.spans)) for row in pii_df.collect()
    )
    assert to_multiset(rule_matches) == to_multiset(expected)


def test_context_bootstrapping_finds_unseen_identifiers_in_two_iterations():
    expected = {
        **{f"Contact user{n}@mail.example": "Contact <EMAIL>" for n in range(120)},
        **{f"Contact KX-{n}0417": "Contact <IDENTIFIER>" for n in range(8)},
        **{f"Badge KX-{n}0417": "Badge <IDENTIFIER>" for n in range(8)},
        "😀 badge zz_9_unseen.": "😀 badge <IDENTIFIER>.",
        "Own seed ID-778899": "Own seed <IDENTIFIER>",
        "Both +4111 1111 1111 9 rules": "Both <PHONE> rules",
        "Part 10.0.0.1": "Part <IP>",
        **{
            text: text
            for text in ["Part AB-123456", "Part AB-654321", "contact nobody", "", None]
        },
    }
    # Repeating a single seed after "part" must not cause that word to be learned as a PII context.
    texts = [*expected, *["Part 10.0.0.1"] * 50]
    docs_df = make_documents_df((i % 3 or None, text) for i, text in enumerate(texts))
    pii_df = detect_pii(docs_df, seeds=make_df("value string", [("ID-778899",)]))
    assert to_multiset(redact(docs_df, pii_df), "row.text", "text") == to_multiset(
        (t, expected[t]) for t in texts
    )


def test_empty_input_returns_no_rows():
    assert detect_pii(make_documents_df([])).isEmpty()
