"""Deduplicate rows by key.

Every variant reduces each input partition to one row per key before the shuffle, so a hot key
costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.operators.screening import all_not_null


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first row per key according to `order_by`, treating null as a regular key value.

    The row number (always 1) is included only if `rank_column` is set. For deterministic results,
    order by every column that may differ.
    """
    rank_name = rank_column or "_rank"
    ranked = df.withColumn(
        rank_name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    deduplicated = ranked.filter(F.col(rank_name) == 1)
    return deduplicated if rank_column else deduplicated.drop(rank_name)


def distinct_on(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Apply `first_per_key` and sort the result by key, nulls last."""
    return first_per_key(df, keys, order_by).orderBy(*map(F.asc_nulls_last, keys))


def first_complete_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, dropping keys whose first row contains a null.

    This gives the distinct rows of a natural join between the table and its first rows, where
    nulls never match, without the cost of the join.
    """
    return first_per_key(df, keys, order_by).filter(all_not_null(*df.columns))


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys and `columns` of the maximum row per key, comparing `columns` in order.

    Nulls sort lowest. The optimizer knows an aggregate is unique on its keys, so it eliminates a
    left join to the result when a query uses none of its columns.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*")
