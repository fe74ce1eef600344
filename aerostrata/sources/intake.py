"""Ingest JSON and CSV files from the delivery directories into bronze, each exactly once.

A load writes its rows, rejected lines and per-file audit records to a hidden staging directory,
then renames it to `loaded/<source>/run-<number>-<step>`, committing all three atomically.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.unions import union_by_name
from aerostrata.session import held, run_concurrently
from aerostrata.sinks.files import Folder
from aerostrata.sources.declared import BATCH, TEXT_FEEDS, Source
from aerostrata.sources.files import (
    FILES_PER_STEP,
    SourceFileChangedError,
    FileSet,
    find_new_files,
)
from aerostrata.sources.lines import LOADED, REJECTED, SKIPPED, parse_files

_RUNS_PATH = "loaded/runs"
_COUNT_COLUMNS = {
    "loaded_rows": LOADED,
    "rejected_lines": REJECTED,
    "skipped_lines": SKIPPED,
}
_CHECKSUM = "sum(crc32(binary(line_text)) + 1) AS checksum"
_LOAD_AUDIT_SCHEMA = (
    "file string, size long, modified long, checksum long, batch string, load_run int, "
    + ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
)


def ingest_text_feeds(
    spark: SparkSession, delivery_dir: str, bronze_dir: str
) -> DataFrame:
    """Ingest new files from the four text feeds and return audit records for all loaded files.

    `delivery_dir` contains the feed directories; missing ones are skipped. The result has one row
    per `feed` and `file`, with its `batch`, `load_run` and loaded, rejected and skipped line
    counts. A loaded file may be deleted, but changing its lines raises `SourceFileChangedError`.
    """
    bronze = Folder(spark, bronze_dir)
    deliveries = Folder(spark, delivery_dir)
    if bronze.qualified == deliveries.qualified:
        raise ValueError(
            "bronze reads the feed folders inside it as they are; load from elsewhere"
        )
    run = len(bronze.entries(_RUNS_PATH)) + 1
    bronze.write_text(f"{_RUNS_PATH}/{run}", deliveries.qualified)
    feeds = [
        (FileSet(spark, deliveries, source.folder), source)
        for source in TEXT_FEEDS.values()
    ]
    run_concurrently(
        spark, [partial(_load, *feed, bronze, run) for feed in feeds if feed[0].exists]
    )
    return union_by_name(
        _stored(spark, bronze, source, "files", _LOAD_AUDIT_SCHEMA).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, source in TEXT_FEEDS.items()
    ).drop("size", "modified", "checksum")


def get_ingested_files(spark: SparkSession, bronze: Folder, source: Source) -> FileSet:
    """Return the file set containing a feed's rows from all ingestion runs."""
    return FileSet(
        spark, bronze, f"loaded/{source.name}", source.schema(), inside="/*/rows"
    )


def read_rejected_lines(
    spark: SparkSession, bronze_dir: str, source: Source
) -> DataFrame:
    """Read a feed's rejected lines, each with its source `file`."""
    schema = "file string, line_text string"
    return _stored(spark, Folder(spark, bronze_dir), source, "rejected", schema)


def _stored(
    spark: SparkSession, bronze: Folder, source: Source, kind: str, schema: str
) -> DataFrame:
    file_set = FileSet(
        spark, bronze, f"loaded/{source.name}", schema, inside=f"/*/{kind}"
    )
    return file_set.read(None if file_set.exists else [])


def _load(file_set: FileSet, source: Source, bronze: Folder, run: int) -> None:
    spark = file_set.spark
    listing_df = file_set.listing()
    read_audit_log = partial(
        _stored, spark, bronze, source, "files", _LOAD_AUDIT_SCHEMA
    )
    _verify_loaded_files_unchanged(file_set, listing_df, read_audit_log())
    for step in count():
        new_files = find_new_files(listing_df, read_audit_log(), may_vanish=True)
        if new_files.num_rows:
            parsed_df = parse_files(
                file_set.read(new_files["file"].to_pylist()), source
            )
            files_df = spark.createDataFrame(new_files).withColumn(
                "load_run", F.lit(run)
            )
            with bronze.draft() as staging_path:
                _write(parsed_df, files_df, source, bronze.child(staging_path))
                bronze.publish(staging_path, f"loaded/{source.name}/run-{run}-{step}")
        if new_files.num_rows < FILES_PER_STEP:
            return


def _verify_loaded_files_unchanged(
    file_set: FileSet, listing_df: DataFrame, audit_df: DataFrame
) -> None:
    """Verify the checksums of loaded files whose modification time has changed."""
    modified_df = audit_df.join(
        listing_df.selectExpr("file", "modified AS now"), "file"
    )
    modified_df = (
        modified_df.filter("modified != now").select("file", "checksum").orderBy("file")
    )
    while stored_checksums := dict(modified_df.take(FILES_PER_STEP)):
        current_df = (
            file_set.read(list(stored_checksums)).groupBy("file").agg(F.expr(_CHECKSUM))
        )
        if mismatches := stored_checksums.items() - set(current_df.collect()):
            raise SourceFileChangedError(
                f"{min(mismatches)[0]} has changed since it was loaded"
            )
        modified_df = modified_df.filter(F.col("file") > max(stored_checksums))


def _write(
    parsed_df: DataFrame, files_df: DataFrame, source: Source, location: str
) -> None:
    verdict = F.col("verdict")
    batch = F.col(BATCH) if source.batched else F.lit(None).cast("string")
    counts = (
        F.count_if(verdict == value).alias(name)
        for name, value in _COUNT_COLUMNS.items()
    )
    with held(parsed_df):
        valid_df = parsed_df.filter(verdict == LOADED).select(
            *source.columns, batch.alias("of_batch")
        )
        valid_df.write.parquet(
            f"{location}/rows", partitionBy=["of_batch"] if source.batched else []
        )
        rejected_df = parsed_df.filter(verdict == REJECTED).select("file", "line_text")
        rejected_df.write.parquet(f"{location}/rejected")
        totals_df = parsed_df.groupBy("file", batch.alias(BATCH)).agg(
            F.expr(_CHECKSUM), *counts
        )
        files_df.join(totals_df, "file", "left").fillna(0).write.parquet(
            f"{location}/files"
        )
