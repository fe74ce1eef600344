"""Scratch space in the folder that the cluster shares under `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostrata.session import is_local
from aerostrata.sinks.files import Folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerostrata-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage; the directory is created on first write."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialized(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    with Folder(spark, _get_checkpoint_dir(spark)).temporary(prefix) as location:
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_and_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialized(
        df.observe(observation, F.count("*").alias("rows")), prefix
    )
    return materialized_df, observation.get["rows"]
