"""Many-to-one joins from fact tables to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A million booking numbers or flight keys take under 100 MB on every executor.
MAX_BROADCAST_KEYS = 1_000_000
# Maximum number of keys to inline in an IN filter.
MAX_PUSHDOWN_KEYS = 2_000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `facts`, tolerating skew in `facts`. Join key types must match.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions according to their size, but only when both sides come directly from
    a shuffle. A lookup table that was just grouped by the key is already partitioned and is not
    reshuffled. Adding the key's hash to the join keys forces that shuffle.
    """
    facts, lookup = (
        df.withColumn("_route", F.xxhash64(*keys)) for df in (facts, lookup)
    )
    return facts.join(lookup, [*keys, "_route"], how).drop("_route")


def prefilter_history(
    history: DataFrame, increment: DataFrame, row_count: int, key: str
) -> DataFrame:
    """Filter `history` to the keys of a small increment to avoid shuffling all of it in a join.

    `row_count` is the size of `increment`. A broadcast semi join drops unmatched rows during the
    scan. For a large increment, `history` is returned as is and the downstream join does the matching.
    """
    if row_count > MAX_BROADCAST_KEYS:
        return history
    increment_keys = F.broadcast(increment.select(F.col(key).alias("_wanted")))
    history_key = F.col(key).try_cast(increment.schema[key].dataType)
    return history.join(increment_keys, history_key == F.col("_wanted"), "left_semi")


def prune_history(history: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Like `prefilter_history`, but push small key sets down to the scan for data skipping."""
    keys = increment.select(key).distinct()
    key_values = [value for (value,) in keys.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return prefilter_history(history, keys, keys.count(), key)
    return history.filter(F.col(key).isin(key_values))


def backfill(
    df: DataFrame, candidates: DataFrame, key: str, column: str, placeholder: str
) -> DataFrame:
    """Replace `placeholder` in `column` with each distinct value in `candidates` for the same key.

    Rows without the placeholder, or without a matching candidate, are unchanged.
    """
    is_placeholder = F.col(column).eqNullSafe(placeholder)
    replacements = (
        candidates.filter(F.col(column).isNotNull())
        .select(F.col(key).alias("_wanted"), F.col(column).alias("_offer"))
        .distinct()
    )
    joined = join_lookup(
        df.withColumn("_wanted", F.when(is_placeholder, F.col(key))),
        replacements,
        ["_wanted"],
    )
    return (
        joined.withColumn(column, F.coalesce("_offer", column))
        .select(*df.columns)
        .distinct()
    )
