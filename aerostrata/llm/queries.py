"""Queries that run each operator on a corpus folder and flatten the result to plain columns.

The folder contains `documents.parquet` and `embeddings.parquet`. Large outputs such as token ids
are returned as digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm import language_model, neighbours, sentence_pieces, simhash
from aerostrata.llm.embedding_dedup import find_near_duplicate_vectors
from aerostrata.llm.language_id import learn_prototypes, predict_language
from aerostrata.llm.line_dedup import remove_duplicate_lines
from aerostrata.llm.packing import pack
from aerostrata.llm.pii import DISCOVERED_KIND, detect_pii
from aerostrata.llm.pii_rules import RULES
from aerostrata.llm.sharding import assign_shards, record_size
from aerostrata.llm.tables import read_table
from aerostrata.llm.token_pieces import token_pieces

NUM_SHARDS = 40
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    cleaned = remove_duplicate_lines(read_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(queries, embeddings, NUM_NEIGHBOURS)


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents, in id order, to 40 shards of roughly equal byte size."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = assign_shards(
        records, NUM_SHARDS, F.col("size"), ["doc_id", "text_crc32", "size"]
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with its position in a training sequence."""
    return packing_plan(read_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum."""
    tokenizer_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks = token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    digests = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digests, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    rule_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language after training on the labels of 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    prediction = predict_language(spark, learn_prototypes(docs.filter(~held_out)))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=10)
    model = language_model.train(docs, held_out=held_out)
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, and the bytes spanned."""
    model_path = _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    docs = read_table(spark, folder, "documents")
    return sentence_pieces.encode(docs, model_path, with_decoded=True).select(
        "doc_id",
        F.array_size("starts").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("ends", -1).cast("long").alias("spanned_bytes"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and connected component at Hamming distance <= 3."""
    groups = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the id string modulo `of` equals `fold`; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _tokenizer_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
