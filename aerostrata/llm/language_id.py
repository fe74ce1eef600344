"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva).

Each letter maps to a random vector of +1 and -1. A trigram binds its letters by multiplying their
vectors, each rotated by its position, and a profile bundles trigrams by summing them. A language's
prototype is the profile of all its texts, and a text is assigned to the nearest prototype by cosine
similarity. Trigrams are weighted by the square root of their count so frequent ones do not dominate.
"""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    splitmix64,
    split_batches_by_bytes,
)
from aerostrata.llm.tables import stored, sanitized_text

UNDETERMINED = "und"
# Limits the number of prototypes that are collected and broadcast.
MAX_LANGUAGES = 8192
_MIN_LETTERS_TO_FILTER = 16
# Length bands use a text's distinct trigram count, since repeats do not raise its score.
_BANDS, _BANDS_PER_DOUBLING = 128, 2
_SLICE_BYTES = 2**20
_TEXT_BATCH_SIZE = 2048
_TRIGRAM_BATCH_SIZE = 512
_CODE_POINT_BITS = 21


class Prototypes(NamedTuple):
    """The sorted learned languages, a unit vector for each, and the labelled training texts."""

    languages: list[str]
    vectors: np.ndarray
    labelled: DataFrame


def learn_prototypes(docs: DataFrame, dimensions: int = 4096) -> Prototypes:
    """Learn one trigram prototype per `lang`, ignoring rows with no label or no letters."""
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, from 192")

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            langs = batch["lang"].dictionary_encode()
            text_indices, trigrams = _extract_trigrams(
                batch["text"].to_pylist(), letter_table
            )
            counts = _count_trigrams(
                langs.indices.to_numpy()[text_indices], trigrams, len(langs.dictionary)
            )
            yield pa.record_batch(
                [
                    langs.dictionary.take(counts.owner),
                    counts.trigrams[counts.trigram],
                    counts.count,
                ],
                ["lang", "trigram", "count"],
            )

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for langs, trigrams, totals in batches:
            langs = langs.dictionary_encode()
            indices = np.arange(len(trigrams))
            counts = _TrigramCounts(
                trigrams.to_numpy(),
                indices,
                langs.indices.to_numpy(),
                totals.to_numpy(),
            )
            profiles = _build_profiles(counts, len(langs.dictionary), dimensions)
            profile_array = to_list_array(
                profiles.ravel(), np.arange(len(profiles) + 1) * dimensions
            )
            yield pa.record_batch({"lang": langs.dictionary, "part": profile_array})

    labelled = docs.select(
        F.make_valid_utf8("lang").alias("lang"), sanitized_text()
    ).dropna()
    trigram_counts = labelled.mapInArrow(
        count_by_language, "lang string, trigram long, count long"
    )
    partials = trigram_counts.groupBy("lang", "trigram").agg(F.sum("count"))
    partials = partials.mapInArrow(
        build_partial_profiles, "lang string, part array<float>"
    )
    sums = (
        partials.select("lang", F.posexplode("part")).groupBy("lang", "pos").sum("col")
    )
    sorted_sums = F.sort_array(
        F.collect_list(F.struct("pos", F.col("sum(col)").alias("value")))
    )
    prototypes = stored(
        sums.groupBy("lang").agg(sorted_sums["value"].alias("vector")), "prototypes"
    )
    prototype_table = prototypes.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if prototype_table.num_rows > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    vectors = (
        prototype_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    return Prototypes(prototype_table["lang"].to_pylist(), unit_vectors, labelled)


def predict_language(spark: SparkSession, prototypes: Prototypes) -> Column:
    """Return a struct column with the predicted `lang` and `score` of the `text` column.

    The score is the cosine similarity, floored at 0. Null texts and texts without letters get `und`
    with score 0, as do all texts if no language was learned. Ties go to the language that sorts
    first.
    """
    labels = pa.array([*prototypes.languages, UNDETERMINED], pa.string())

    def to_struct(lang_ids: np.ndarray, scores: np.ndarray, _: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [labels.take(lang_ids), scores], ["lang", "score"]
        )

    return _judged(spark, prototypes, to_struct, "lang string, score double")


def filter_known_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Filter to rows whose text resembles a learned language, preserving all columns.

    A text is dropped if it has no letters or scores at most half the typical score of labelled
    texts of that language and length; a shared alphabet alone gives about a third. One or two
    words can score that low in their own language, so short texts only need to contain a letter.
    The same applies to all texts if no language was learned.
    """
    docs_with_letters = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not prototypes.languages:
        return docs_with_letters
    is_short = ~F.col("text").rlike(
        rf"^(?:\P{{L}}*+\p{{L}}){{{_MIN_LETTERS_TO_FILTER}}}"
    )
    thresholds_bc = docs.sparkSession.sparkContext.broadcast(
        _compute_score_thresholds(prototypes)
    )

    def exceeds_threshold(
        lang_ids: np.ndarray, scores: np.ndarray, bands: np.ndarray
    ) -> pa.Array:
        return pa.array(scores > thresholds_bc.value[lang_ids, bands])

    return docs_with_letters.filter(
        is_short | _judged(docs.sparkSession, prototypes, exceeds_threshold, "boolean")
    )


def _compute_score_thresholds(prototypes: Prototypes) -> np.ndarray:
    """Return half the median score of correctly classified texts, per language and length band.

    Scores grow with length, at most by its square root. Each band therefore bounds the estimates of
    bands with fewer texts, which handles bands that are empty or contain only noise. Thresholds are
    floored at three standard deviations of the chance similarity between unrelated profiles.
    """
    languages, vectors, labelled = prototypes
    labels = pa.array([*languages, None], pa.string())

    def to_struct(
        lang_ids: np.ndarray, scores: np.ndarray, bands: np.ndarray
    ) -> pa.Array:
        columns = [labels.take(lang_ids), lang_ids, scores, bands]
        return pa.StructArray.from_arrays(columns, ["lang", "best", "score", "band"])

    schema = "lang string, best long, score double, band long"
    predictions = labelled.withColumn(
        "it", _judged(labelled.sparkSession, prototypes, to_struct, schema)
    )
    # Round scores to keep the aggregation state of the exact median small.
    score = F.when(F.col("it.lang") == F.col("lang"), F.round("it.score", 3))
    band_stats = predictions.groupBy("it.best", "it.band").agg(
        F.count(score).alias("texts"), F.median(score).alias("median")
    )
    band_stats = sorted(
        band_stats.dropna().collect(),
        key=lambda row: (-row.texts, row.median, row.band),
    )
    lower = np.zeros((len(labels), _BANDS))
    upper = np.ones((len(labels), _BANDS))
    for lang_id, band, _, median in band_stats:
        clipped_median = np.clip(median, lower[lang_id, band], upper[lang_id, band])
        growth = np.sqrt(2 ** ((np.arange(_BANDS) - band) / _BANDS_PER_DOUBLING))
        lower[lang_id] = np.maximum(
            lower[lang_id], clipped_median * np.minimum(growth, 1)
        )
        upper[lang_id] = np.minimum(
            upper[lang_id], clipped_median * np.maximum(growth, 1)
        )
    return np.maximum(lower / 2, 3 / math.sqrt(vectors.shape[1]))


def _judged(
    spark: SparkSession,
    prototypes: Prototypes,
    output_fn: Callable[..., pa.Array],
    schema: str,
) -> Column:
    """Classify the `text` column and apply `output_fn` to the language ids, scores and bands."""
    vectors_bc = spark.sparkContext.broadcast(prototypes.vectors)

    @F.arrow_udf(schema)
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _build_letter_table()
        batches = (pa.record_batch({"text": column}) for column in columns)
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            for start in range(0, batch.num_rows, _TEXT_BATCH_SIZE):
                texts = batch["text"].slice(start, _TEXT_BATCH_SIZE).to_pylist()
                yield output_fn(
                    *_find_nearest_prototypes(texts, letter_table, vectors_bc.value)
                )

    return predict(sanitized_text())


class _TrigramCounts(NamedTuple):
    """Sparse counts of `trigrams[trigram]` per `owner` (text or language), sorted by `trigram`."""

    trigrams: np.ndarray
    trigram: np.ndarray
    owner: np.ndarray
    count: np.ndarray


def _build_letter_table() -> np.ndarray:
    """Build a table mapping letter code points to themselves and the rest to 0 (word separator)."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def _extract_trigrams(
    texts: list[str], letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's source text index and its three code points packed into one integer."""
    padded = [f" {text.lower()} " for text in texts]
    offsets = lengths_to_offsets(list(map(len, padded)))
    symbols = letter_table[np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")]
    keep_mask = (symbols > 0) | (np.roll(symbols, 1) > 0)
    keep_mask[offsets[:-1]] = True
    symbols = symbols[keep_mask].astype(np.int64)
    text_indices = offsets_to_row_indices(offsets)[keep_mask]
    trigrams = (
        symbols[:-2] << _CODE_POINT_BITS | symbols[1:-1]
    ) << _CODE_POINT_BITS | symbols[2:]
    within_text = text_indices[:-2] == text_indices[2:]
    return text_indices[2:][within_text], trigrams[within_text]


def _count_trigrams(
    owner_ids: np.ndarray, trigrams: np.ndarray, num_owners: int
) -> _TrigramCounts:
    encoded = pa.array(trigrams).dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * num_owners + owner_ids
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return _TrigramCounts(
        encoded.dictionary.to_numpy(), *np.divmod(pair_keys, num_owners), counts
    )


def _trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as vectors of +1 and -1.

    A set bit represents -1, so binding is XOR. Rotations shift by whole 64-bit words.
    """
    num_words = dimensions // 64
    bits = np.zeros((len(trigrams), num_words), np.uint64)
    for position in range(3):
        letter = trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        bits ^= np.roll(
            splitmix64(letter[:, None] * num_words + np.arange(num_words)),
            position,
            axis=1,
        )
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _build_profiles(
    counts: _TrigramCounts, num_owners: int, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each owner.

    Weights are rounded to integers, so a text's sums are exact regardless of summation order.
    """
    weights = np.rint(8 * np.sqrt(counts.count))
    profiles = np.zeros((num_owners, dimensions), np.float32)
    batch_starts = range(0, len(counts.trigrams), _TRIGRAM_BATCH_SIZE)
    offsets = np.searchsorted(counts.trigram, [*batch_starts, len(counts.trigrams)])
    for batch_start, (start, stop) in zip(batch_starts, pairwise(offsets)):
        vectors = _trigram_vectors(
            counts.trigrams[batch_start : batch_start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        weight_matrix = np.zeros((num_owners, len(vectors)), np.float32)
        weight_matrix[
            counts.owner[start:stop], counts.trigram[start:stop] - batch_start
        ] = weights[start:stop]
        nonzero_rows = np.flatnonzero(weight_matrix.any(axis=1))
        profiles[nonzero_rows] += weight_matrix[nonzero_rows] @ vectors
    return profiles


def _find_nearest_prototypes(
    texts: list[str], letter_table: np.ndarray, prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's language id (`len(prototypes)` if undetermined), score and length band."""
    lang_ids = np.full(len(texts), len(prototypes))
    scores = np.zeros(len(texts))
    distinct_counts = np.ones(len(texts))
    if len(prototypes):
        counts = _count_trigrams(*_extract_trigrams(texts, letter_table), len(texts))
        distinct_counts = np.bincount(counts.owner, minlength=len(texts)).clip(1)
        profiles = _build_profiles(counts, len(texts), prototypes.shape[1]).astype(
            np.float64
        )
        norms = np.sqrt(np.einsum("ij,ij->i", profiles, profiles))
        has_letters = norms > 0
        cosines = (profiles @ prototypes.T)[has_letters] / norms[has_letters, None]
        cosines = cosines.round(12)
        lang_ids[has_letters], scores[has_letters] = cosines.argmax(
            axis=1
        ), cosines.max(axis=1).clip(0, 1)
    return (
        lang_ids,
        scores,
        (_BANDS_PER_DOUBLING * np.log2(distinct_counts)).astype(np.int64),
    )
