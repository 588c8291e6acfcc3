"""Prepares documents for language-model training, one stage after the other.

Documents of low quality go, one document of each near-duplicate group stays, documents that hold
benchmark passages go, personal data is masked, and the rest is encoded to token ids. Every stage
writes its result as Parquet, and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.llm import byte_bpe, decontaminate, near_dedup, pii, quality
from mixcast.llm.queries import BYTE_RANKS, QUALITY_THRESHOLD, tokenizer_file
from mixcast.llm.text import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Column that numbers the rows inside a stage, and the least number of rows without an id of their own.
ROW, OWN_ROWS = "_row", 1 << 62


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts; null and empty texts are scored like any other."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = _with_row(docs)
    scores = quality.quality_scores(rows, quality.fit_quality(docs, labels, F.lit(True)), id_col=ROW)
    return _without(rows, scores.where(F.col("score") < QUALITY_THRESHOLD))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id; documents without words all stay.

    Of rows that repeat both id and text, one stays. A row whose id is missing or repeated stays only if no
    other of its group has an id of its own.
    """
    rows = _with_row(docs)
    left = _without(rows, near_dedup.near_duplicates(rows, id_col=ROW).where("NOT kept"), keep_row=True)
    again = F.col(ROW) >= OWN_ROWS
    return left.where(~again).union(left.where(again).dropDuplicates([ROW])).drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    rows = _with_row(docs)
    return _without(rows, decontaminate.benchmark_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each personal datum in its place."""
    found = pii.personal_data(docs.withColumn("doc_id", F.struct(*docs.columns)), pii.fit_field(docs))
    whole = found.select("doc_id.*", "masked")
    length = F.when(F.col("masked").eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.length("masked").cast("long"))
    return whole.withColumn("n_chars", length).withColumn("text", F.col("masked")).drop("masked")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encoded(docs, tokenizer_file(BYTE_RANKS))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level encoding", encode_tokens),
]


def _with_row(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row: its id, or a hash of id and text where the id is missing or repeated.

    So two texts of one id are judged apart. Only ids are counted, and the few that repeat are joined.
    """
    repeated = docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 OR _id IS NULL").select("_id")
    # Written, so that Spark knows its size when it chooses how to join it.
    repeated = saved(repeated.withColumn("_again", F.lit(True)), "repeated-ids")
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + OWN_ROWS
    joined = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(*docs.columns, F.when(F.col("_again"), own).otherwise(F.col("doc_id").cast("long")).alias(ROW))


def _without(rows: DataFrame, rejected: DataFrame, keep_row: bool = False) -> DataFrame:
    """The documents whose row number is not among the rejected ones."""
    left = rows.join(rejected.select(ROW).distinct(), ROW, "left_anti").select(*rows.columns)
    return left if keep_row else left.drop(ROW)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*COLUMNS)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
