"""Row-level operations for incremental loads: watermarks, key checks and version comparison."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maps each column to a SQL aggregate that can be reapplied to partial results, such as `sum(x)`.
Combiners = Mapping[str, str]


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the merge nondeterministic."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with an example key if `df` is not unique on `keys`."""
    counts = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > 1)
    )
    duplicate = counts.agg(F.min(F.struct(*keys, "_rows"))).first()[0]
    if duplicate is not None:
        key_text = ", ".join(f"{key}={duplicate[key]!r}" for key in keys)
        raise DuplicateKeyError(
            f"the source holds {duplicate['_rows']} rows with {key_text}"
        )


def filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter `df` by the keys in `other` using a null-safe 'left_semi' or 'left_anti' join."""
    other_keys = other.select(*(F.col(key).alias(f"_{key}") for key in keys))
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys)
    )
    return df.join(other_keys, join_condition, how)


def combine_by_key(
    df: DataFrame, keys: Sequence[str], combiners: Combiners
) -> DataFrame:
    """Aggregate to one row per key, preserving the data type of each aggregated column."""
    agg_exprs = (
        F.expr(sql).cast(df.schema[name].dataType).alias(name)
        for name, sql in combiners.items()
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def merge_layers_sql(
    layers: Sequence[str], schema: StructType, keys: Sequence[str], combiners: Combiners
) -> str:
    """Build a query that merges `layers` into one row per key.

    The layers are relations ordered oldest first, each unique on `keys`. Columns without a
    combiner take their latest value. The oldest layer is the largest, so its rows are
    re-aggregated only if their key appears in a later layer.
    """
    base_query, *delta_queries = (
        f"SELECT *, {index} AS _age FROM {layer}" for index, layer in enumerate(layers)
    )
    if not delta_queries:
        return f"SELECT * FROM {layers[0]}"
    join_condition = " AND ".join(f"oldest.`{key}` <=> later.`{key}`" for key in keys)

    def build_select_expr(name: str) -> str:
        agg_expr = combiners.get(name, f"max_by(`{name}`, _age)")
        cast_expr = (
            f"CAST({agg_expr} AS {schema[name].dataType.simpleString()}) AS `{name}`"
        )
        return f"`{name}`" if name in keys else cast_expr

    return f"""
        WITH oldest AS ({base_query}), later AS ({" UNION ALL ".join(delta_queries)})
        SELECT * EXCEPT (_age) FROM oldest ANTI JOIN later ON {join_condition}
        UNION ALL
        SELECT {", ".join(map(build_select_expr, schema.names))}
        FROM (
            SELECT * FROM oldest SEMI JOIN later ON {join_condition} WHERE {bool(combiners)}
            UNION ALL SELECT * FROM later
        )
        GROUP BY ALL"""


def filter_after_watermark(
    source: DataFrame,
    target: DataFrame,
    time_column: str,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return the `source` rows strictly after the watermark.

    The watermark is the maximum `time_column` in `target` minus `lookback`. Rows at or before it
    and rows with a null timestamp are skipped permanently. If `target` has no timestamps, all
    rows are returned. The watermark is inlined as a literal so the `source` scan can skip old files.
    """
    watermark = target.agg(
        (F.max(time_column) - F.lit(lookback)).cast("string")
    ).first()[0]
    if watermark is None:
        return source
    return source.filter(
        F.col(time_column) > F.lit(watermark).cast(target.schema[time_column].dataType)
    )


def join_before_after(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on `keys`, returning their rows as `before` and `after` structs."""
    row_struct = F.struct(*after.columns)
    return before.select(*keys, row_struct.alias("before")).join(
        after.select(*keys, row_struct.alias("after")), list(keys), "full"
    )


def classify_merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each key as kept, inserted, unchanged or updated by merging `source` into `target`."""
    before, after = F.col("before"), F.col("after")
    action = (
        F.when(after.isNull(), "kept")
        .when(before.isNull(), "inserted")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    return join_before_after(target, source, keys).select(
        *keys, action.alias("merge_action")
    )
