"""Each operator of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcast.llm import (
    byte_bpe, decontaminate, language_model, main_text, near_dedup, nearest, pii, quality, source_mix, token_counts, warc,
)
from mixcast.llm.text import remainder
from mixcast.session import run_dir

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
# Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
# Weights of the sources in a mixture, dealt out in turn to the sources in order of name.
SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a language model learned from nine tenths of them."""
    return language_model.language_model_scores(_table(spark, tables, "documents"), remainder("doc_id", 10) == 0)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, at a shingle similarity of 0.85."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that hold a benchmark passage, and how closely."""
    return decontaminate.benchmark_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, held_out = _table(spark, tables, "documents"), remainder("doc_id", 5) == 0
    model = quality.fit_quality(docs, _table(spark, tables, "labels"), ~held_out)
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, tables, "pages"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, searched among all vectors."""
    return nearest.nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """The token count of every document, and whether it is too long for one training sequence."""
    counts = token_counts.token_counts(_table(spark, tables, "documents"), tokenizer_file(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of pattern matches, and all spans as text."""
    docs = _table(spark, tables, "documents")
    found = pii.personal_data(docs, pii.fit_field(docs)).select("doc_id", "spans", F.filter("spans", lambda s: s["base"]).alias("base"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every web page written to WARC archives and read back as a capture."""
    path = run_dir(spark, "archives")
    warc.write_archives(_table(spark, tables, "pages"), path)
    fields, response = F.col("metadata"), F.col("response")
    return warc.read_captures(spark, path).select(
        fields["page-id"].cast("long").alias("page_id"),
        response["length"].alias("payload_bytes"),
        response["digest"].alias("payload_digest"),
        response["type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    ranks = tokenizer_file(BYTE_RANKS)
    ids = byte_bpe.encoded(_table(spark, tables, "documents"), ranks)
    return byte_bpe.decoded(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mixture takes that is half as large again as all documents."""
    docs = _table(spark, tables, "documents")
    # One row per source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in SOURCE_WEIGHTS]), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    weights = docs.select("source").distinct().select("source", weight.alias("weight"))
    return source_mix.mixed_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
