"""Register the feed directories as external tables, so that SQL users can query bronze by name."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.unions import union_by_name
from aerostrata.sinks.database import Database
from aerostrata.sources.declared import BATCH, SOURCES, Source


class BronzeCatalog:
    """A database of external tables over the feed directories under `bronze_dir`.

    Every operation is idempotent, and registration never modifies the underlying files.
    With `quoted_line_breaks`, a CSV field may span lines; each file is then read by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        bronze_dir: str,
        quoted_line_breaks: bool = False,
    ):
        self._spark = spark
        self._csv_options = (
            {"multiLine": "true", "lineSep": "\n"} if quoted_line_breaks else {}
        )
        self._database = Database(spark, database, bronze_dir)
        self._bronze_dir = bronze_dir

    def register(self, source: Source) -> None:
        """Create the source's table with its declared schema; call `sync` to add partitions."""
        options = {
            **source.options,
            **(self._csv_options if source.file_format == "csv" else {}),
        }
        self._database.declare(
            source.name,
            source.schema(as_stored=True),
            source.file_format,
            {**options, "path": f"{self._bronze_dir}/{source.folder}"},
            BATCH if source.batched else None,
        )

    def register_all(self) -> None:
        """Register all seven sources and their existing batch partitions."""
        for source in SOURCES.values():
            self.register(source)
            if source.batched:
                self.sync(source)

    def batches(self, source: Source) -> set[str]:
        """Return the batch partitions registered in the catalog."""
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._table(source)}").collect()
        return {unquote(row.partition.removeprefix(f"{BATCH}=")) for row in partitions}

    def sync(self, source: Source) -> list[str]:
        """Register and return new batch partitions. Existing partitions are never dropped."""
        existing_batches = self.batches(source)
        self._spark.sql(f"REPAIR TABLE {self._table(source)} ADD PARTITIONS")
        return sorted(self.batches(source) - existing_batches)

    def read(self, source: Source) -> DataFrame:
        """Read the registered table with canonical column names."""
        return self._spark.table(self._table(source)).toDF(*source.columns)

    def batch_sizes(self, source: Source) -> DataFrame:
        """Return the `row_count` of each registered batch."""
        return self.read(source).groupBy(BATCH).agg(F.count("*").alias("row_count"))

    def control_totals(self) -> DataFrame:
        """Count rows, non-empty values and characters per source column for reconciliation."""
        return union_by_name(
            _compute_column_totals(source, self.read(source))
            for source in SOURCES.values()
        )

    def _table(self, source: Source) -> str:
        return self._database.qualified(source.name)


def _compute_column_totals(source: Source, df: DataFrame) -> DataFrame:
    totals = []
    for name in source.columns:
        if name in source.numeric:
            filled_count = F.count(name)
            char_count = F.lit(0).cast("bigint")
        else:
            filled_count = F.count_if(F.col(name) != "")
            char_count = F.zeroifnull(F.sum(F.length(name)))
        totals.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                filled_count.alias("filled_count"),
                char_count.alias("char_count"),
            )
        )
    totals_df = df.agg(F.array(*totals).alias("totals"))
    return totals_df.select(F.lit(source.name).alias("source_name"), F.inline("totals"))
