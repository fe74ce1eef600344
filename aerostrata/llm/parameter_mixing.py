"""Train the weights of `maxent` by iterative parameter mixing (McDonald et al.).

In each round, every replica runs SGD on its own shard of the examples, and Spark averages the
weight deltas. Between rounds the weights are materialised as a table of blocks, which is sent to
each task in the same shuffle as its examples. Only the final weights are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.arrays import to_binary_array, lengths_to_offsets
from aerostrata.llm.maxent import Tokens, Tree, run_sgd, zero_weights
from aerostrata.llm.tables import stored

_TOKENS_PER_REPLICA = 5_000_000
_FEWEST_REPLICAS, _MOST_REPLICAS = 6, 4096
_FEWEST_TASKS, _TASKS_PER_CORE = 3, 2
# Each task gets a full copy of the weights, which only pays off at about this many tokens per row.
_TOKENS_PER_ROW = 3
_ROWS_PER_BLOCK = 512
_ROWS_PER_BATCH = 128 * _ROWS_PER_BLOCK
_BYTES_PER_FETCH = 2**21
# Blocks that no replica has updated yet are all zeros and are omitted.
_BLOCK_SCHEMA = "block long, state binary"

# Converts a replica's Arrow record batches into token batches.
Reader = Callable[[Iterator[pa.RecordBatch]], Iterator[Tokens]]


def train_with_parameter_mixing(
    examples: DataFrame,
    reader: Reader,
    num_tokens: int,
    tree: Tree,
    num_rounds: int,
    shape: tuple[int, int],
) -> np.ndarray:
    """Train a tree's softmax weights on examples totalling `num_tokens`, sharded by `draw`."""
    sc = examples.sparkSession.sparkContext
    num_replicas = _num_replicas(num_tokens, num_rounds)
    # Replicas run sequentially within a task, so weight copies do not grow with the corpus size.
    target_tasks = math.ceil(
        num_tokens / max(num_rounds, 1) / shape[0] / _TOKENS_PER_ROW
    )
    num_tasks = min(
        num_replicas,
        max(target_tasks, _FEWEST_TASKS),
        _TASKS_PER_CORE * sc.defaultParallelism,
    )
    replica_id, round_id = assign_replica_and_round(num_tokens, num_rounds)
    assigned = examples.withColumns(
        {"replica": replica_id, "task": replica_id % num_tasks}
    )
    sort_cols = ["replica", "draw", *examples.drop("draw").columns]
    broadcast_tree = sc.broadcast(tuple(tree))
    blocks = examples.sparkSession.range(0).selectExpr(
        "id AS block", "binary(NULL) AS state"
    )
    for current_round in range(num_rounds):
        block_copies = blocks.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
        )
        round_input = (
            assigned.filter(round_id == current_round)
            .unionByName(block_copies, allowMissingColumns=True)
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions(*sort_cols)
            .drop("task", "draw")
        )
        deltas = _train_replicas(round_input, reader, type(tree), broadcast_tree, shape)
        blocks = stored(
            _apply_averaged_deltas(
                blocks, deltas, num_replicas, shape[1], 2 * num_tasks
            ),
            "weights",
        )
    broadcast_tree.destroy()
    return _collect_weights(blocks, shape)


def assign_replica_and_round(num_tokens: int, num_rounds: int) -> tuple[Column, Column]:
    """Return columns that assign each example to a replica and a training round by its `draw`."""
    replica_id = F.pmod("draw", F.lit(_num_replicas(num_tokens, num_rounds))).cast(
        "int"
    )
    return replica_id, F.pmod(F.hash("draw"), F.lit(max(num_rounds, 1)))


def _num_replicas(num_tokens: int, num_rounds: int) -> int:
    required = math.ceil(num_tokens / max(num_rounds, 1) / _TOKENS_PER_REPLICA)
    return min(max(required, _FEWEST_REPLICAS), _MOST_REPLICAS)


def _state_dtype(num_classes: int) -> np.dtype:
    return np.dtype([("visits", "<i8"), ("weights", "<f2", num_classes)])


def _delta_dtype(num_classes: int) -> np.dtype:
    return np.dtype([("row", "<u2"), ("visits", "<f4"), ("change", "<f2", num_classes)])


def _block_slice(block_id: int) -> slice:
    return slice(block_id * _ROWS_PER_BLOCK, (block_id + 1) * _ROWS_PER_BLOCK)


def _load_state_blocks(
    batches: Iterator[pa.RecordBatch], state: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Load a partition's leading weight blocks into `state` and return the remaining rows."""
    for batch in batches:
        blocks = batch.slice(0, batch["replica"].null_count)
        for block_id, packed in zip(blocks["block"].to_pylist(), blocks["state"]):
            state[_block_slice(block_id)] = np.frombuffer(packed.as_py(), state.dtype)[
                : len(state)
            ]
        if blocks.num_rows < batch.num_rows:
            return chain([batch.slice(blocks.num_rows)], batches)
    return batches


def _group_by_replica(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one iterator of batches per replica. The input must be sorted by `replica`."""

    def split_by_replica(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["replica"].to_numpy(), prepend=-1))
        return (
            batch[start:stop] for start, stop in pairwise([*starts, batch.num_rows])
        )

    chunks = chain.from_iterable(map(split_by_replica, batches))
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk["replica"][0].as_py())
    )


def _train_replicas(
    round_input: DataFrame,
    reader: Reader,
    tree_cls: type[Tree],
    tree: Broadcast,
    shape: tuple[int, int],
) -> DataFrame:
    """Train each replica and return the deltas (`changes`) of its updated rows, per `block`."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = np.zeros(shape[0], _state_dtype(shape[1]))
        weights = zero_weights(*shape)
        for examples in _group_by_replica(_load_state_blocks(iter(batches), initial)):
            weights[:], visits = initial["weights"], initial["visits"].astype(
                np.float64
            )
            run_sgd(weights, visits, tree_cls(*tree.value), reader(examples))
            yield from _compute_deltas(initial, weights, visits)

    return round_input.mapInArrow(train_partition, "block long, changes binary")


def _compute_deltas(
    initial: np.ndarray, weights: np.ndarray, visits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(weights), _ROWS_PER_BATCH):
        chunk = slice(start, start + _ROWS_PER_BATCH)
        rows = start + np.flatnonzero(visits[chunk] != initial["visits"][chunk])
        previous = initial.take(rows)
        deltas = np.empty(len(rows), _delta_dtype(weights.shape[1]))
        row_block_ids, deltas["row"] = np.divmod(rows, _ROWS_PER_BLOCK)
        deltas["visits"] = visits[rows] - previous["visits"]
        deltas["change"] = weights.take(rows, axis=0) - previous["weights"]
        block_ids, lengths = np.unique(row_block_ids, return_counts=True)
        packed = to_binary_array(
            deltas.view(np.uint8), lengths_to_offsets(lengths) * deltas.itemsize
        )
        yield pa.record_batch({"block": block_ids, "changes": packed})


def _apply_averaged_deltas(
    blocks: DataFrame,
    deltas: DataFrame,
    num_replicas: int,
    num_classes: int,
    num_tasks: int,
) -> DataFrame:
    """Update each weight row with the average of the replicas' deltas, weighted by visit count.

    Deltas are streamed into one running sum per block, so task memory is bounded by the model size.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = defaultdict(
            lambda: np.zeros(_ROWS_PER_BLOCK, _state_dtype(num_classes))
        )
        visits = defaultdict(lambda: np.zeros(_ROWS_PER_BLOCK))
        sums = defaultdict(lambda: np.zeros((_ROWS_PER_BLOCK, num_classes)))
        for batch in batches:
            for block_id, state, delta in zip(*batch.to_pydict().values()):
                if delta is None:
                    states[block_id][:] = np.frombuffer(
                        state, _state_dtype(num_classes)
                    )
                    continue
                delta = np.frombuffer(delta, _delta_dtype(num_classes))
                dense = np.zeros(_ROWS_PER_BLOCK, delta.dtype)
                dense.put(delta["row"], delta)
                replica_visits = dense["visits"].astype(np.float64)
                visits[block_id] += replica_visits
                sums[block_id] += np.einsum(
                    "ij,i->ij", dense["change"].astype(np.float64), replica_visits
                )
        while sums:
            block_id, total = sums.popitem()
            total = total.astype(np.float32)
            count = visits[block_id].astype(np.float32)
            states[block_id]["weights"] += total / np.maximum(count, 1)[:, None]
            states[block_id]["visits"] += count.astype(np.int64) // num_replicas
        for block_id, state in states.items():
            yield pa.record_batch({"block": [block_id], "state": [state.tobytes()]})

    combined = blocks.unionByName(deltas, allowMissingColumns=True)
    return combined.repartition(num_tasks, "block").mapInArrow(
        merge_partition, _BLOCK_SCHEMA
    )


def _collect_weights(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Collect the weights to the driver, streaming small partitions to avoid a second full copy."""
    weights = np.zeros(shape, np.float16)
    num_partitions = math.ceil(weights.nbytes / _BYTES_PER_FETCH)
    for block_id, state in blocks.repartition(num_partitions).toLocalIterator():
        state = np.frombuffer(state, _state_dtype(shape[1]))
        weights[_block_slice(block_id)] = state["weights"][: len(weights)]
    return weights
