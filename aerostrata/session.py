"""Helpers for SparkSession setup, concurrent job submission and caching."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def start_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for the library's jobs; master and resources come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Lookup joins rely on adaptive query execution to split skewed partitions.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Concurrent writers let a task write valid and invalid rows without sorting them first.
        .config("spark.sql.maxConcurrentOutputFileWriters", "4")
        # A build or micro-batch generates more classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        # Recording the Python call site of every column makes plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for the Spark config keys that are not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently; wait for all, then raise the first failure if any."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit.

    Lineage is preserved, so partitions cached on a lost executor can be recomputed.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
