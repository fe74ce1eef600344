"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the
last preserve the input columns, including any beyond `doc_id`, `text` and `lang`; a stage that
modifies `text` also recomputes `n_chars`. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm.language_id import filter_known_languages, learn_prototypes
from aerostrata.llm.line_dedup import remove_duplicate_lines
from aerostrata.llm.pii import detect_pii, redact
from aerostrata.llm.queries import packing_plan
from aerostrata.llm.simhash import drop_near_duplicates
from aerostrata.llm.tables import read_table, stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn the labelled languages; drop texts that are null, have no letters or match none."""
    return filter_known_languages(docs, learn_prototypes(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result."""
    deduplicated = remove_duplicate_lines(docs)
    return _replace_text(
        deduplicated.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster; texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>`, without dropping any rows."""
    return _replace_text(redact(docs, detect_pii(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position; null text counts as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _replace_text(edited_docs: DataFrame) -> DataFrame:
    """Update the `row` struct with the edited `text`, refresh any `n_chars`, and flatten it."""
    row = F.col("row").withField("text", F.col("text"))
    row_schema = edited_docs.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return edited_docs.select(row.alias("row")).select("row.*")
