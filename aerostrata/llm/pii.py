"""Detect PII with fixed rules, then discover more from the contexts of those matches.

This is pattern bootstrapping in the style of DIPRE and Snowball, seeded with the rule matches.
Each candidate identifier is linked to its surrounding words, forming a corpus-wide bipartite graph
of patterns and instances. A pattern's confidence is the mean confidence of its distinct instances.
Unknown instances of a high-confidence pattern are accepted as identifiers and contribute to the
scores of other patterns in the next iteration.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from aerostrata.llm.pii_rules import (
    RULES,
    find_identifier_candidates,
    extract_context_patterns,
)
from aerostrata.llm.tables import (
    document_key,
    materialize_with_metric,
    stored,
    sanitized_text,
)
from aerostrata.operators.lookups import join_lookup

DISCOVERED_KIND = "identifier"
_SPANS_TYPE = "array<struct<kind string, start long, end long>>"
_MENTIONS_TYPE = "array<struct<kind string, start long, end long, value string, patterns array<string>>>"


def detect_pii(
    docs: DataFrame, least_confidence: float = 0.7, seeds: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, the PII `spans` and the `document` key for each input row.

    Each span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are ordered by
    kind (email, ip, card, phone, then identifier for discovered values) and start; spans from
    different rules may overlap. `seeds` can supply extra known identifiers in a `value` column.

    Null or empty text has no spans. Null and duplicate ids pass through, and duplicate texts add
    no evidence for a pattern. Empty input returns an empty result.
    """
    if not 0 < least_confidence <= 1:
        raise ValueError("least_confidence must be above 0 and at most 1")
    rows = stored(_with_mentions(docs), "mentions")
    mentions = rows.select("row_id", F.posexplode("mentions").alias("place", "it"))
    mentions = mentions.select("row_id", "place", "it.*")
    seed_values = mentions.where(F.col("kind") != DISCOVERED_KIND).select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value"))
    graph = mentions.select(F.explode("patterns").alias("pattern"), "value")
    identifiers = bootstrap(graph, seed_values, least_confidence)

    sorted_spans = F.sort_array(
        F.collect_list(F.struct("place", "kind", "start", "end"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("place")).alias(
        "spans"
    )
    spans_by_row = (
        join_lookup(mentions, identifiers, ["value"], "inner")
        .groupBy("row_id")
        .agg(spans)
    )
    return rows.join(spans_by_row, "row_id", "left").select(
        "document.doc_id",
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        "document",
    )


def bootstrap(graph: DataFrame, seeds: DataFrame, least_confidence: float) -> DataFrame:
    """Expand the seeds along (`pattern`, `value`) edges; return each `value` and its `confidence`.

    Pattern scores are smoothed with one extra unknown instance, so a few seeds cannot give full
    confidence. A value keeps the confidence of the best pattern that first discovered it, so
    confidence decays with each hop from the seeds. Iteration stops when no new values are found.
    """
    graph = stored(graph.distinct(), "contexts")
    known = seeds.distinct().withColumn("confidence", F.lit(1.0))
    known, known_count = materialize_with_metric(known, "identifiers", F.count("*"))
    # Round so that summation order cannot affect a pattern whose score is at the threshold.
    confidence = F.round(F.sum("confidence") / (F.count("*") + 1), 9).alias(
        "confidence"
    )
    while True:
        pattern_scores = (
            join_lookup(graph, known, ["value"]).groupBy("pattern").agg(confidence)
        )
        accepted_patterns = pattern_scores.where(
            F.col("confidence") >= least_confidence
        )
        matched_edges = join_lookup(graph, accepted_patterns, ["pattern"], "inner")
        candidates = matched_edges.selectExpr("value", "confidence AS offer")
        merged = known.unionByName(candidates, allowMissingColumns=True).groupBy(
            "value"
        )
        merged = merged.agg(
            F.coalesce(F.max("confidence"), F.max("offer")).alias("confidence")
        )
        known, new_count = materialize_with_metric(merged, "identifiers", F.count("*"))
        if new_count == known_count:
            return known
        known_count = new_count


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Return each input `row` as a struct, and its `text` with detected spans masked as `<KIND>`.

    Overlapping spans merge into one placeholder. Null texts and texts without spans are unchanged.
    """

    @F.pandas_udf("string")
    def mask_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return texts.combine(
            spans, lambda text, text_spans: text and _mask_spans(text, text_spans)
        )

    spans_by_doc = (
        detections.where(F.array_size("spans") > 0)
        .select("document", "spans")
        .distinct()
    )
    rows = join_lookup(
        docs.select(document_key(), F.struct("*").alias("row")),
        spans_by_doc,
        ["document"],
    )
    text_to_mask = F.when(F.isnotnull("spans"), F.make_valid_utf8("row.text"))
    return rows.select(
        "row", F.coalesce(mask_texts(text_to_mask, "spans"), "row.text").alias("text")
    )


def _with_mentions(docs: DataFrame) -> DataFrame:
    """Return each row's `document` key, a unique `row_id`, and its known or candidate PII."""
    # Every rule needs one of these characters, so most texts never have to leave the JVM.
    texts = docs.select(
        document_key(), F.when(F.col("text").rlike("[0-9@_]"), sanitized_text())
    )
    schema = texts.select(
        "document", F.lit(None).cast(_MENTIONS_TYPE).alias("mentions")
    ).schema
    mentions_type = to_arrow_type(schema["mentions"].dataType)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, contents in batches:
            mentions = [
                _extract_mentions(text) if text else [] for text in contents.to_pylist()
            ]
            yield pa.record_batch(
                {"document": keys, "mentions": pa.array(mentions, mentions_type)}
            )

    return texts.mapInArrow(scan_batches, schema).withColumn(
        "row_id", F.monotonically_increasing_id()
    )


def _extract_mentions(text: str) -> list[tuple[str, int, int, str, list[str]]]:
    spans = [(kind, span) for kind, rule in RULES.items() for span in rule(text)]
    spans += [
        (DISCOVERED_KIND, span)
        for span in find_identifier_candidates(text, [span for _, span in spans])
    ]
    return [
        (kind, *span, text[slice(*span)], extract_context_patterns(text, *span))
        for kind, span in spans
    ]


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
