"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import os
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"
SYLLABLES = {
    "aa": "ka ri mo shi ta nu ze yo".split(),
    "bb": "ech ung ver sch ei lich ß ö".split(),
    "cc": "при вет да мо ло ко ст ры".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row row_id document at line tokens levels count node root mask fingerprint component_id "
    "vector length key part position spans value score word draw it a.b"
).split()
# Nulls in every column, blank texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, "aa"),
    (9002, "", None),
    (9003, " \t\n\x0b\r\n", "bb"),
    (None, "kari mota nuze", "aa"),
    (None, None, None),
    (9004, "Taka\u00a0YOmo Éz\x00 😀 ri\r\nshi", "aa"),
    (9004, "Taka\u00a0YOmo Éz\x00 😀 ri\r\nshi", "aa"),
    (9004, "verung schei lichß", "bb"),
    (-7, "nu", None),
]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text[, lang]) DataFrame in up to 3 partitions, plus conflicting columns."""
    return with_conflicting_columns(make_df(DOCUMENT_SCHEMA, rows).coalesce(3))


def vectors(rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(make_df(VECTOR_SCHEMA, rows).coalesce(3))


def write_corpus(corpus_dir, table_name: str, df: DataFrame) -> str:
    df.write.parquet(f"{corpus_dir}/{table_name}.parquet")
    return str(corpus_dir)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    labels = label_connected_components(len(ids), edges)
    members = {}
    for label, node_id in zip(labels, ids):
        members.setdefault(label, []).extend([] if node_id is None else [node_id])
    return [min(members[label], default=None) for label in labels]
