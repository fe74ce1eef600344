"""Train a maximum-entropy language model on a corpus, and score texts with it.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text.
Spark computes exact token counts. The most frequent words are broadcast with the model; the rest
stay in a table and form the `rare` class. A join maps them to leaves of a second tree under that
class, so every word is both predicted individually and used as a feature.

A corpus is encoded once: its token ids and rare-word ranks are materialized and reused for every
training round and for scoring.

See `maxent` for the model itself, and `parameter_mixing` for how Spark trains it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    split_batches_by_bytes,
)
from aerostrata.llm.lexicon import Lexicon, Words, hash_words
from aerostrata.llm.maxent import (
    HuffmanTree,
    RankTree,
    Tokens,
    Tree,
    build_contexts,
    make_scorer,
)
from aerostrata.llm.parameter_mixing import (
    Reader,
    train_with_parameter_mixing,
    assign_replica_and_round,
)
from aerostrata.llm.tables import stored, sanitized_text
from aerostrata.session import with_defaults

# Token ids: rare and unknown words, the end token, then frequent words by descending count.
_RARE, _END, _FIRST_WORD = 0, 1, 2
# A text's rare words use hashes as feature keys and are stored space-separated. The two context
# keys preceding each rare word are packed into one long.
_ENCODED_COLUMNS = "ids binary, hashes binary, words string, contexts array<long>"
_RARE_TOKEN_DTYPE = np.dtype([("draw", "<i4"), ("rank", "<i8"), ("context", "<i8")])
# `draw` values in a bundle differ only in these low bits, so a replica sorts 1/16 at a time.
_BUNDLE_BITS = 28
_SLICE_BYTES = 2**19
_SLICES_PER_COUNT = 32
_COUNTING_GROUPS = 4096
_WORDS_PER_BUCKET = 2**18
# Distinct words, ranks and hashes are too high-cardinality for dictionary encoding.
_NO_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}
_JOIN_CONF = _NO_DICTIONARY_CONF | {
    # A shuffled hash join avoids sorting rare tokens if each vocabulary partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows hold only a few numbers, so use large Arrow batches.
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(2**18),
}


@dataclass(frozen=True)
class ModelSize:
    """Softmax branching factor, weight table size and limits on the broadcast vocabulary."""

    classes: int = 16
    hash_bits: int | None = None
    frequent_words: int = 2**18
    longest_word: int = 64

    def rows(self, num_tokens: int) -> int:
        """Return 2**hash_bits, or by default 2048 * cbrt(num_tokens) rounded up to a power of 2."""
        return 2 ** (self.hash_bits or math.ceil(11 + math.log2(num_tokens + 1) / 3))


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts, including end tokens. `rare` has `word`, `count` and `rank`."""

    frequent: pa.Array
    counts: np.ndarray
    rare: DataFrame
    rare_tree: RankTree
    tokens: int
    distinct: int
    singletons: int


@dataclass(frozen=True)
class Predictor:
    """A hierarchical softmax tree and its trained weights."""

    tree: Tree
    weights: np.ndarray


@dataclass(frozen=True)
class EncodedCorpus:
    """The materialized `texts` and `rare_tokens` encoded from `docs`."""

    docs: DataFrame
    texts: DataFrame
    rare_tokens: DataFrame


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary, a predictor over frequent words and the `rare` class, and one within `rare`."""

    vocabulary: Vocabulary
    frequent: Predictor
    rare: Predictor
    corpus: EncodedCorpus | None = None


class _WorkerCachedBroadcast:
    """A value built from a broadcast once per worker and reused across its tasks in a stage."""

    def __init__(
        self, sc: SparkContext, build: Callable[..., Any], *parts: Any
    ) -> None:
        self.shared = sc.broadcast({"parts": parts})
        self._build = build

    def get(self) -> Any:
        cache = self.shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["parts"])
        return cache["built"]


def train(
    docs: DataFrame,
    rounds: int = 3,
    size: ModelSize = ModelSize(),
    held_out: Column | bool = False,
) -> LanguageModel:
    """Train for one epoch, with the texts split across `rounds` rounds.

    Rows where `held_out` is true are excluded from training. They are still encoded, so `score`
    does not need to read the same `docs` again.

    Null texts are treated as empty, duplicate rows count each time, and empty input yields an
    untrained model. Texts are distributed by hash, so the partitioning of `docs` does not matter.
    """
    if size.classes < 2 or size.classes % 2:
        raise ValueError("classes must be even")
    is_training = ~F.lit(held_out).eqNullSafe(True)
    vocabulary = _build_vocabulary(docs.filter(is_training), size)
    corpus = _encode_corpus(docs, vocabulary, is_training, rounds)

    texts = corpus.texts.filter("teaches").select("draw", "ids", "hashes")
    tree = HuffmanTree.grow(np.maximum(vocabulary.counts, 1), size.classes)
    frequent_predictor = _fit(texts, _read_texts, vocabulary.tokens, tree, rounds, size)
    tree = vocabulary.rare_tree
    num_rare_tokens = int(vocabulary.counts[_RARE])
    rare_predictor = Predictor(tree, np.zeros((1, size.classes), np.float16))
    if num_rare_tokens:
        bundles = corpus.rare_tokens.filter("teaches").select("draw", "bundle")
        rare_predictor = _fit(
            bundles, _read_bundles, num_rare_tokens, tree, rounds, size
        )
    return LanguageModel(vocabulary, frequent_predictor, rare_predictor, corpus)


def score(docs: DataFrame, model: LanguageModel, smoothing: float = 0.1) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the text's log10 probability under the model. Out-of-vocabulary words form a single
    outcome whose probability within the rare class is estimated from the number of singletons.
    `base_score` is the same metric for a unigram baseline with additive `smoothing`.

    A null or empty text has only the end token. Null and duplicate ids pass through, and empty
    input gives an empty result. If `docs` is the same DataFrame object passed to `train`, the
    snapshot encoded during training is scored.
    """
    vocabulary = model.vocabulary
    corpus = model.corpus
    sc = docs.sparkSession.sparkContext
    if corpus is None or corpus.docs is not docs:
        corpus = _encode_corpus(docs, vocabulary, teaches=F.lit(False), rounds=1)
    frequent_bc, rare_bc = (
        _broadcast_predictor(sc, predictor)
        for predictor in (model.frequent, model.rare)
    )
    counts_bc = sc.broadcast(vocabulary.counts)

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tree, predict), counts = frequent_bc.get(), counts_bc.value
        depths = tree.depths.astype(np.uint8)
        is_known = counts > 0
        base_scores = np.log10(counts + smoothing)
        is_known[_RARE], base_scores[_RARE] = False, 0
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "ids"):
            ids, contexts, offsets = _decode_texts(batch)
            # Sort by tree depth to batch the softmaxes of tokens at the same depth.
            order = np.argsort(depths.take(ids), kind="stable")
            scores = np.empty(len(ids))
            scores[order] = predict(ids.take(order), contexts.take(order, axis=1))
            sums = _sum_token_scores(
                offsets[:-1], is_known.take(ids), base_scores.take(ids), scores
            )
            id_columns = {name: batch[name] for name in ("row_id", "doc_id")}
            yield pa.record_batch({**id_columns, "n_tokens": np.diff(offsets), **sums})

    # Out-of-vocabulary (OOV) words never occur in training, so their probability is estimated.
    rare_count = int(vocabulary.counts[_RARE])
    oov_count = vocabulary.singletons + 1

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, predict = rare_bc.get()
        counts = np.append(0, np.diff(tree.masses) // np.diff(tree.bounds))
        base_scores = np.log10(counts + smoothing)
        for batch in batches:
            rare_tokens = flatten_bytes(batch["bundle"])[0].view(_RARE_TOKEN_DTYPE)
            row_ids = flatten_bytes(batch["row_ids"])[0].view(np.int64)
            ranks = rare_tokens["rank"]
            is_known = ranks >= 0
            run_indices = tree.bounds.searchsorted(ranks, "right")
            scores = np.log10(
                np.where(is_known, rare_count, oov_count) / (rare_count + oov_count)
            )
            scores[is_known] += predict(
                ranks[is_known], _unpack_context_keys(rare_tokens["context"][is_known])
            )
            order = np.argsort(row_ids)
            starts = np.flatnonzero(np.diff(row_ids[order], prepend=-1))
            sums = _sum_token_scores(
                starts, is_known[order], base_scores[run_indices[order]], scores[order]
            )
            yield pa.record_batch({"row_id": row_ids[order[starts]], **sums})

    sums_schema = "n_known long, base_score double, score double"
    texts = corpus.texts.select("row_id", F.col("doc_id").cast("long"), "ids", "hashes")
    frequent_scores = texts.mapInArrow(
        score_frequent, f"row_id long, doc_id long, n_tokens long, {sums_schema}"
    )
    # Materialize in a separate job so that no worker holds both weight tables.
    frequent_scores = stored(frequent_scores, "scores")
    rare_scores = corpus.rare_tokens.mapInArrow(
        score_rare, f"row_id long, {sums_schema}"
    )
    sums = (
        frequent_scores.unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in frequent_scores.drop("row_id").columns
            )
        )
    )
    with with_defaults(docs.sparkSession, _JOIN_CONF):
        sums = stored(sums, "score-sums")
    log_normalizer = math.log10(
        vocabulary.tokens + smoothing * (vocabulary.distinct + 1)
    )
    base_score = F.col("base_score") - F.col("n_tokens") * log_normalizer
    return sums.withColumn("base_score", base_score).drop("row_id")


def _sum_token_scores(
    starts: np.ndarray, *token_metrics: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum `n_known`, `base_score` and `score` over the token segments beginning at `starts`."""
    sums = (np.add.reduceat(metric, starts) for metric in token_metrics)
    return dict(zip(("n_known", "base_score", "score"), sums))


def _broadcast_predictor(
    sc: SparkContext, predictor: Predictor
) -> _WorkerCachedBroadcast:
    """Broadcast a predictor so that each worker builds its tree and scoring function once."""
    tree_cls = type(predictor.tree)

    def build(fields: tuple, weights: np.ndarray) -> tuple[Tree, Callable]:
        tree = tree_cls(*fields)
        return tree, make_scorer(weights, tree)

    return _WorkerCachedBroadcast(sc, build, tuple(predictor.tree), predictor.weights)


def _encode_corpus(
    docs: DataFrame, vocabulary: Vocabulary, teaches: Column, rounds: int
) -> EncodedCorpus:
    """Encode frequent words by lexicon lookup, rare ones by join. `teaches` flags training rows."""
    lexicon_bc = _WorkerCachedBroadcast(
        docs.sparkSession.sparkContext, Lexicon, vocabulary.frequent
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            passthrough = {name: batch[name] for name in ("doc_id", "draw", "teaches")}
            yield pa.record_batch(
                passthrough | _encode_texts(batch["text"], lexicon_bc.get())
            )

    shuffle_key = F.xxhash64("doc_id", "text").alias("draw")
    id_type = docs.select("doc_id").dtypes[0][1]
    texts = (
        docs.select("doc_id", shuffle_key, teaches.alias("teaches"), sanitized_text())
        .mapInArrow(
            encode_batches,
            f"doc_id {id_type}, draw long, teaches boolean, {_ENCODED_COLUMNS}",
        )
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    with with_defaults(docs.sparkSession, _JOIN_CONF):
        texts = stored(texts, "tokens")
        ranked = _explode_rare_tokens(texts).join(vocabulary.rare, "word", "left")
        bundles = _bundle_rare_tokens(ranked, int(vocabulary.counts[_RARE]), rounds)
        bundles = stored(bundles, "rare-tokens")
    lexicon_bc.shared.destroy()
    return EncodedCorpus(docs, texts, bundles)


def _encode_texts(texts: pa.Array, lexicon: Lexicon) -> dict[str, pa.Array]:
    """Encode texts as the `_ENCODED_COLUMNS` arrays. The ids include end tokens."""
    words = Words.of(texts)
    lexicon_indices = lexicon.places(words)
    rare_words = words.strings(np.flatnonzero(lexicon_indices < 0))
    ids = np.where(lexicon_indices < 0, _RARE, lexicon_indices + _FIRST_WORD)
    ids = np.insert(ids, words.bounds[1:], _END)
    offsets = words.bounds + np.arange(len(texts) + 1)
    hashes = hash_words(rare_words).view(np.int32)
    rare_indices = np.flatnonzero(ids == _RARE)
    contexts = _build_contexts(ids, hashes, offsets)
    rare_offsets = rare_indices.searchsorted(offsets)
    return {
        "ids": to_binary_array(ids, offsets),
        "hashes": to_binary_array(hashes, rare_offsets),
        "words": pc.binary_join(to_list_array(rare_words, rare_offsets), " "),
        "contexts": to_list_array(
            contexts.take(rare_indices, axis=1).T.ravel().view(np.int64), rare_offsets
        ),
    }


def _build_contexts(
    ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build each token's context keys, using ids for frequent words and hashes for rare words."""
    keys = ids.copy()
    keys[np.flatnonzero(ids == _RARE)] = hashes
    return build_contexts(keys, offsets)


def _decode_texts(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a batch of encoded texts into token ids, contexts and per-text offsets."""
    (packed, offsets), (hashes, _) = flatten_bytes(texts["ids"]), flatten_bytes(
        texts["hashes"]
    )
    ids = packed.view(np.int32)
    offsets //= ids.itemsize
    return ids, _build_contexts(ids, hashes.view(np.int32), offsets), offsets


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    return (
        _decode_texts(batch)[:2]
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "ids")
    )


def _explode_rare_tokens(texts: DataFrame) -> DataFrame:
    """Return one row per rare token, with its `word`, `context` and shuffle key (`draw`)."""
    words = F.posexplode(F.split("words", " ")).alias("pos", "word")
    exploded = texts.select("row_id", "teaches", "draw", "contexts", words).filter(
        "word != ''"
    )
    return exploded.selectExpr(
        "row_id",
        "teaches",
        "hash(draw, pos) AS draw",
        "word",
        "contexts[pos] AS context",
    )


def _unpack_context_keys(contexts: np.ndarray) -> np.ndarray:
    """Unpack int64 contexts into two rows of int32 keys."""
    return np.ascontiguousarray(contexts).view(np.int32).reshape(-1, 2).T


def _bundle_rare_tokens(
    rare_tokens: DataFrame, num_tokens: int, rounds: int
) -> DataFrame:
    """Pack rare tokens into bundles by replica and round, each keyed by its first token's `draw`.

    Non-training tokens are bundled separately. Out-of-vocabulary words get rank -1.
    """

    def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("share")
            starts = np.flatnonzero(np.diff(batch["share"].to_numpy(), prepend=-1))
            offsets = np.append(starts, batch.num_rows)
            fields = [batch[name].to_numpy() for name in _RARE_TOKEN_DTYPE.names]
            packed = np.rec.fromarrays(fields, dtype=_RARE_TOKEN_DTYPE).view(
                np.uint8, np.ndarray
            )
            columns = {name: batch[name].take(starts) for name in ("draw", "teaches")}
            columns["bundle"] = to_binary_array(
                packed, offsets * _RARE_TOKEN_DTYPE.itemsize
            )
            columns["row_ids"] = to_binary_array(batch["row_id"].to_numpy(), offsets)
            yield pa.record_batch(columns)

    replica, round_no = assign_replica_and_round(num_tokens, rounds)
    bundle_key = F.shiftleft(replica * rounds + round_no + 1, 32 - _BUNDLE_BITS)
    bundle_key = F.when(
        F.col("teaches"), bundle_key + F.shiftrightunsigned("draw", _BUNDLE_BITS)
    )
    rare_tokens = rare_tokens.select(
        "row_id", "teaches", *_RARE_TOKEN_DTYPE.names, bundle_key.alias("share")
    )
    return rare_tokens.fillna({"rank": -1, "share": 0}).mapInArrow(
        pack_bundles, "draw int, teaches boolean, bundle binary, row_ids binary"
    )


def _read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """Yield a replica's rare tokens sorted by `draw`, regardless of how they were bundled."""
    packed = (bundle for batch in batches for bundle in batch["bundle"].to_pylist())
    bundles = (np.frombuffer(bundle, _RARE_TOKEN_DTYPE) for bundle in packed)
    for _, group in groupby(bundles, lambda bundle: bundle["draw"][0] >> _BUNDLE_BITS):
        tokens = np.frombuffer(b"".join(group), _RARE_TOKEN_DTYPE)
        tokens = tokens.take(
            np.lexsort([tokens["context"], tokens["rank"], tokens["draw"]])
        )
        yield tokens["rank"], _unpack_context_keys(tokens["context"])


def _rank_rare_words(
    rare_words: DataFrame, num_buckets: int, num_classes: int
) -> tuple[DataFrame, RankTree]:
    """Rank words by count and build their tree. Ties are numbered within hash buckets."""
    group_keys = ["count", "bucket"]
    rare_words = rare_words.withColumn(
        "bucket", F.pmod(F.hash("word"), F.lit(num_buckets))
    )
    groups = (
        rare_words.groupBy(*group_keys)
        .agg(F.count("*").alias("words"))
        .orderBy(*group_keys)
        .toArrow()
    )
    counts = groups["count"].to_numpy()
    group_sizes = groups["words"].to_numpy()
    offsets = lengths_to_offsets(group_sizes)
    boundaries = np.flatnonzero(np.diff(counts, prepend=-1, append=0))
    tree = RankTree(
        offsets[boundaries],
        lengths_to_offsets(group_sizes * counts)[boundaries],
        num_classes,
    )
    start_ranks = groups.select(group_keys).append_column(
        "first", pa.array(offsets[:-1])
    )
    rare_words = rare_words.join(
        F.broadcast(rare_words.sparkSession.createDataFrame(start_ranks)), group_keys
    )
    rank = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("first").orderBy("word"))
        - 1
    )
    with with_defaults(rare_words.sparkSession, _NO_DICTIONARY_CONF):
        return (
            stored(
                rare_words.select("word", "count", rank.alias("rank")), "rare-words"
            ),
            tree,
        )


def _word_counts(docs: DataFrame) -> DataFrame:
    """Return each `word` and its `count`. Words are never empty, so "" represents the end token.

    Most words occur only once per task, so they are shuffled in hash groups, not one per row.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            Words.of(batch["text"])
            for batch in split_batches_by_bytes(batches, _SLICE_BYTES)
        )
        parts = (
            (chunk.strings(np.arange(chunk.bounds[-1])), len(chunk.bounds) - 1)
            for chunk in chunks
        )
        while buffered := list(islice(parts, _SLICES_PER_COUNT)):
            words, text_counts = zip(*buffered)
            tokens = pa.chunked_array([*words, pa.repeat("", sum(text_counts))])
            words, counts = tokens.value_counts().flatten()
            groups = (hash_words(words) % _COUNTING_GROUPS).astype(np.int16)
            order = np.argsort(groups, kind="stable")
            sizes = np.bincount(groups)
            groups = np.flatnonzero(sizes)
            offsets = lengths_to_offsets(sizes[groups])
            words = pc.binary_join(to_list_array(words.take(order), offsets), " ")
            counts = to_list_array(counts.take(order), offsets)
            yield pa.record_batch({"group": groups, "words": words, "counts": counts})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_words, "group long, words string, counts array<long>"
    )
    return (
        partial_counts.repartition("group")
        .select(
            "group", "counts", F.posexplode(F.split("words", " ")).alias("pos", "word")
        )
        .groupBy("group", "word")
        .agg(F.sum(F.expr("counts[pos]")).alias("count"))
        .drop("group")
    )


def _build_vocabulary(docs: DataFrame, size: ModelSize) -> Vocabulary:
    with with_defaults(docs.sparkSession, _NO_DICTIONARY_CONF):
        counts = stored(_word_counts(docs), "vocabulary")

    # Choose the frequent-word cutoff from a log-frequency histogram of at most 512 levels.
    is_broadcastable = F.octet_length("word").between(1, size.longest_word)
    level = (
        F.when(is_broadcastable, F.ceil(8 * F.log2("count")))
        .otherwise(0)
        .alias("level")
    )
    histogram = counts.groupBy(level).agg(
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.count_if(F.expr("count = 1 AND word != ''")).alias("singletons"),
        F.sum(F.expr("if(word = '', count, 0)")).alias("ends"),
    )
    histogram = sorted(histogram.collect(), reverse=True)
    num_words, num_tokens, num_singletons, num_end_tokens = (
        sum(row[i] for row in histogram) for i in range(1, 5)
    )
    cumulative = zip(histogram, accumulate(row.words for row in histogram))
    cutoff = max(
        (row.level for row, total in cumulative if total > size.frequent_words),
        default=0,
    )

    frequent_words = counts.filter(level > cutoff).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    frequent_counts = frequent_words["count"].to_numpy()
    rare_words = counts.filter((level <= cutoff) & (F.col("word") != ""))
    rare_words, rare_tree = _rank_rare_words(
        rare_words, num_words // _WORDS_PER_BUCKET + 1, size.classes
    )
    return Vocabulary(
        frequent=frequent_words["word"].combine_chunks(),
        counts=np.append(
            [num_tokens - num_end_tokens - frequent_counts.sum(), num_end_tokens],
            frequent_counts,
        ),
        rare=rare_words,
        rare_tree=rare_tree,
        tokens=num_tokens,
        distinct=num_words,
        singletons=num_singletons,
    )


def _fit(
    examples: DataFrame,
    reader: Reader,
    num_tokens: int,
    tree: Tree,
    rounds: int,
    size: ModelSize,
) -> Predictor:
    shape = size.rows(num_tokens), size.classes
    return Predictor(
        tree,
        train_with_parameter_mixing(examples, reader, num_tokens, tree, rounds, shape),
    )
