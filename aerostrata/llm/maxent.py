"""Scoring and training kernels for a hashed maximum-entropy model with a hierarchical softmax.

Each word is a leaf in a class tree whose depth depends on the vocabulary size. A word's
probability is the product of one softmax per ancestor class. The logits of each softmax are its
log unigram prior plus one weight row per feature: the previous word (bigram), the previous two
(trigram), and the word two positions back (skip-gram). Each (feature, class) pair hashes to a row.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from aerostrata.llm.arrays import splitmix64

_TOKENS_PER_STEP = 4096
_LEARNING_RATE = 0.5
# Pseudo-count added to each row's visit count, which regularises rare features.
_PRIOR_VISITS = 16
_MAX_LOGIT = 30
# The product of three exponentiated weights of this size still fits in float32.
_MAX_WEIGHT = 29
_CACHE_LINE_BYTES = 64
# Sized so that a chunk's weight rows stay in the per-core cache between read and write-back.
_SOFTMAXES_PER_CHUNK = 768


# A batch of tokens: (leaf ids, contexts).
Tokens = tuple[np.ndarray, np.ndarray]
# One tree level for a subset of tokens: (positions, class ids, prior row indices, target branches).
_Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class HuffmanTree(NamedTuple):
    """A class tree that places frequent words near the root, so they need fewer softmaxes.

    `edges` holds the flat index into `priors` of each node's incoming edge (words first, then
    classes), or -1 for the root. `depths` holds each node's number of ancestors.
    """

    edges: np.ndarray
    depths: np.ndarray
    priors: np.ndarray

    @classmethod
    def grow(cls, counts: np.ndarray, num_classes: int) -> "HuffmanTree":
        """Build the tree by merging the `num_classes` least frequent nodes until one remains."""
        num_internal = math.ceil((len(counts) - 1) / (num_classes - 1))
        edges = np.full(len(counts) + num_internal, -1)
        priors = np.full((num_internal, num_classes), -np.inf, np.float32)
        heap = sorted(zip(counts.tolist(), range(len(counts))))
        for node in range(num_internal):
            arity = (
                num_classes
                if node
                else len(counts) - (num_internal - 1) * (num_classes - 1)
            )
            child_counts, children = np.array([heappop(heap) for _ in range(arity)]).T
            edges[children] = node * num_classes + np.arange(arity)
            priors[node, :arity] = np.log(child_counts / child_counts.sum())
            heappush(heap, (int(child_counts.sum()), len(counts) + node))
        depths = np.zeros(len(edges), np.int32)
        edge = edges.copy()
        while (has_parent := edge >= 0).any():
            depths += has_parent
            edge[has_parent] = edges[len(counts) + edge[has_parent] // num_classes]
        return cls(edges, depths, priors)

    def levels(self, ids: np.ndarray) -> Iterator[_Level]:
        """Yield the softmaxes on the words' paths to the root, deepest level first.

        All tokens of a class are yielded together, because a gradient step on a subset of its
        branches is biased.
        """
        num_internal, num_classes = self.priors.shape
        edge = self.edges.take(ids)
        depths = self.depths.take(ids)
        for depth in range(depths.max(), 1, -1):
            positions = np.flatnonzero(depths >= depth)
            node, branch = _fast_divmod(edge.take(positions), num_classes)
            yield positions, node, node, branch
            edge[positions] = self.edges[-num_internal:].take(node)
        root = np.full(len(ids), num_internal - 1)
        yield np.arange(len(ids)), root, root, edge - (num_internal - 1) * num_classes


class RankTree(NamedTuple):
    """An implicit class tree for vocabularies that do not fit in memory.

    The digits of a word's rank give its path. Words with equal counts form a run of ranks, and all
    priors derive from the runs' `bounds` and cumulative counts (`masses`). A corpus of n tokens has
    at most sqrt(2n) distinct counts.
    """

    bounds: np.ndarray
    masses: np.ndarray
    classes: int

    @property
    def priors(self) -> np.ndarray:
        """Log priors: a uniform row for classes within one run, then a row per level and bound."""
        tables = [np.ones((1, self.classes))]
        for span in self._spans():
            first_children = self.bounds // (span * self.classes) * self.classes
            ranks = (first_children[:, None] + np.arange(self.classes + 1)) * span
            tables.append(np.diff(np.interp(ranks, self.bounds, self.masses)))
        masses = np.concatenate(tables)
        with np.errstate(divide="ignore"):
            return np.log(masses / masses.sum(axis=1, keepdims=True).clip(1)).astype(
                np.float32
            )

    def levels(self, ids: np.ndarray) -> Iterator[_Level]:
        """Yield the softmaxes on the words' paths to the root, deepest level first."""
        positions = np.arange(len(ids))
        vocab_size = int(self.bounds[-1])
        run = np.searchsorted(self.bounds, ids, "right")
        node = ids
        first = self.bounds[run - 1]
        stop = self.bounds[run]
        for level, _ in enumerate(self._spans()):
            node, branch = _fast_divmod(node, self.classes)
            first = first // self.classes
            stop = stop // self.classes
            is_last = node == stop
            prior_idx = (level * len(self.bounds) + run + is_last) * (
                is_last | (node == first)
            )
            yield positions, level * vocab_size + node, prior_idx, branch

    def _spans(self) -> Iterator[int]:
        """Yield the number of words under one branch at each level."""
        span = 1
        while span < self.bounds[-1]:
            yield span
            span *= self.classes


Tree = HuffmanTree | RankTree


def zero_weights(num_rows: int, num_classes: int) -> np.ndarray:
    """Allocate a zeroed, cache-aligned table, so a row of 16 weights occupies one cache line."""
    buf = np.zeros(4 * num_rows * num_classes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buf.ctypes.data % _CACHE_LINE_BYTES
    return np.frombuffer(buf, np.float32, num_rows * num_classes, offset).reshape(
        num_rows, num_classes
    )


def rebatch_to_steps(batches: Iterable[Tokens]) -> Iterator[Tokens]:
    """Rebatch tokens so that the steps of `run_sgd` do not depend on input batch boundaries."""
    ids = np.zeros(0, np.int32)
    contexts = np.zeros((2, 0), np.int32)
    for batch_ids, batch_contexts in batches:
        ids = np.append(ids, batch_ids)
        contexts = np.append(contexts, batch_contexts, axis=1)
        cutoff = len(ids) - len(ids) % _TOKENS_PER_STEP
        yield ids[:cutoff], contexts[:, :cutoff]
        ids, contexts = ids[cutoff:], contexts[:, cutoff:]
    yield ids, contexts


def build_contexts(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of the keys one and two positions before each token in its text."""
    previous = _lag_keys(keys, offsets)
    return np.stack([previous, _lag_keys(previous, offsets)])


def make_scorer(
    weights: np.ndarray, tree: Tree
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a reusable `log_probabilities` scorer that exponentiates the weights only once."""
    factors = zero_weights(*weights.shape)
    prior_probs = np.exp(tree.priors)
    factors[:] = weights
    np.exp(factors.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=factors), out=factors)
    needs_clipping = max(factors.max(), 1 / factors.min()) > math.exp(_MAX_LOGIT / 3)

    def score(ids: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        probs = np.ones(len(ids))
        for positions, rows, prior_idx, branch in _iter_level_features(
            factors, tree, ids, contexts
        ):
            odds = prior_probs.take(prior_idx, axis=0)
            for chunk, _, (product, *other_factors) in _iter_chunks(factors, rows):
                for factor in other_factors:
                    product *= factor
                if needs_clipping:
                    product.clip(
                        math.exp(-_MAX_LOGIT), math.exp(_MAX_LOGIT), out=product
                    )
                odds[chunk] *= product
            probs[positions] *= odds.take(_flat_indices(odds, branch)) / np.einsum(
                "ij->i", odds
            )
        return np.log10(probs)

    return score


def log_probabilities(
    weights: np.ndarray, tree: Tree, ids: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each token given its context."""
    return make_scorer(weights, tree)(ids, contexts)


def run_sgd(
    weights: np.ndarray, visits: np.ndarray, tree: Tree, batches: Iterable[Tokens]
) -> None:
    """Maximise the log-likelihood with mini-batch SGD, updating `weights` and `visits` in place.

    A row's learning rate decays with the square root of its visit count. Its update never exceeds
    the mean gradient over its occurrences, so a text that repeats one word cannot destabilise the
    weights.
    """
    priors = tree.priors
    for ids, contexts in rebatch_to_steps(batches):
        for _, rows, prior_idx, branch in _iter_level_features(
            weights, tree, ids, contexts
        ):
            _apply_gradient_step(
                weights, visits, rows, priors.take(prior_idx, axis=0), branch
            )


def _apply_gradient_step(
    weights: np.ndarray,
    visits: np.ndarray,
    rows: np.ndarray,
    priors: np.ndarray,
    branch: np.ndarray,
) -> None:
    """Update the weight rows for a batch of softmaxes, overwriting `priors` with the errors."""
    step_sizes, duplicate_idx = _record_visits(visits, rows)
    # Most rows occur once and are written back directly. Only duplicates need a scatter-add.
    duplicate_step_sizes = step_sizes.take(duplicate_idx)
    step_sizes.put(duplicate_idx, 0)
    row_view = _as_row_view(weights)
    target_idx = _flat_indices(priors, branch)
    for chunk, chunk_rows, chunk_weights in _iter_chunks(weights, rows):
        errors = _softmax(chunk_weights, priors[chunk])
        np.subtract.at(priors.ravel(), target_idx[chunk], np.float32(1))
        chunk_weights += _scale_errors(errors, step_sizes[:, chunk])
        row_view.put(chunk_rows, chunk_weights.view(row_view.dtype))
    deltas = _scale_errors(
        priors.take(duplicate_idx, 0, mode="wrap"), duplicate_step_sizes
    )
    # View each pair of weights as one complex number to halve the scatter-add work.
    weight_pairs = weights.view(np.complex64)
    deltas = deltas.view(np.complex64)
    row_offsets = rows.take(duplicate_idx) * weight_pairs.shape[1]
    for column, delta in enumerate(deltas.T):
        np.add.at(weight_pairs.ravel()[column:], row_offsets, delta)


def _scale_errors(errors: np.ndarray, step_sizes: np.ndarray) -> np.ndarray:
    """Scale each error row by its step sizes, avoiding broadcasting's overhead on short rows."""
    scaled = step_sizes.repeat(errors.shape[1]).reshape(
        *step_sizes.shape, errors.shape[1]
    )
    scaled *= errors
    return scaled


def _record_visits(
    visits: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment visit counts; return negated step sizes and the flat indices of duplicate rows."""
    before = visits.take(rows)
    np.add.at(visits, rows.ravel(), visits.dtype.type(1))
    after = visits.take(rows)
    denom = np.sqrt(after + _PRIOR_VISITS)
    denom *= 1 / _LEARNING_RATE
    denom += after
    denom -= before
    after -= before
    return np.divide(-1, denom, out=denom).astype(np.float32), np.flatnonzero(after > 1)


def _iter_level_features(
    weights: np.ndarray, tree: Tree, ids: np.ndarray, contexts: np.ndarray
) -> Iterator[tuple[slice | np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the tree levels of each mini-batch, with hashed feature rows in place of class ids."""
    for start in range(0, len(ids), _TOKENS_PER_STEP):
        batch = slice(start, start + _TOKENS_PER_STEP)
        lag1_hash, lag2_hash = splitmix64(contexts[:, batch])
        lag2_hash = splitmix64(lag2_hash)
        features = np.stack([lag1_hash, splitmix64(lag1_hash ^ lag2_hash), lag2_hash])
        # Double hashing: the upper 32 bits of a feature hash are its row stride, which must be odd.
        hash_parts = np.array([features, features >> 32 | 1], np.uint32)
        for positions, node, prior_idx, branch in tree.levels(ids[batch]):
            is_full = len(positions) == len(lag1_hash)
            base, stride = hash_parts if is_full else hash_parts.take(positions, axis=2)
            rows = stride * node.astype(np.uint32)
            rows += base
            rows &= len(weights) - 1
            yield batch if is_full else start + positions, rows.astype(
                np.intp
            ), prior_idx, branch


def _iter_chunks(
    table: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, feature row indices, copy of those rows) for each chunk of softmaxes."""
    chunk_size = math.ceil(
        rows.shape[1] / math.ceil(rows.shape[1] / _SOFTMAXES_PER_CHUNK)
    )
    for start in range(0, rows.shape[1], chunk_size):
        chunk = slice(start, start + chunk_size)
        chunk_rows = rows[:, chunk].copy()
        # Prefetch one element of each row so that the cache misses overlap.
        table.take(chunk_rows * table.shape[1])
        yield chunk, chunk_rows, table.take(chunk_rows, axis=0)


def _flat_indices(table: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row."""
    return np.arange(0, table.size, table.shape[1]) + columns


def _lag_keys(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous key at each position, or -1 at the start of a text."""
    lagged = np.roll(keys, 1)
    lagged[offsets[:-1]] = -1
    return lagged


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as `np.divmod`, several times faster."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _as_row_view(table: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one element per row, so each row is copied in a single operation."""
    return table.view(f"V{table.shape[1] * table.itemsize}").ravel()


def _softmax(feature_weights: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Compute the softmax of the log priors plus three feature weights, overwriting `priors`."""
    logits = feature_weights[0] + feature_weights[1]
    logits += feature_weights[2]
    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    logits += priors
    probs = np.exp(logits, out=priors)
    probs /= np.einsum("ij->i", probs).repeat(probs.shape[1]).reshape(probs.shape)
    return probs
