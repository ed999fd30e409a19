"""From raw documents to training tokens, in stages that each write a table for the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.context import materialize, read_table, run_dir
from parcelwise.llm import byte_bpe, decontaminate, jaccard_join, line_dedup, quality
from parcelwise.llm.jobs import VOCABULARY


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bad lines are removed; documents that were bad throughout go."""
    return quality.clean_documents(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later occurrences of repeated passages are removed; documents of nothing else go."""
    return line_dedup.drop_repeated_passages(docs).filter(F.col("text").rlike(r"\S")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each family of near duplicates stays."""
    return jaccard_join.keep_one_per_family(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_bpe.encode(docs.withColumn("digest", F.sha2("text", 256)), ranks, keep=["digest"])
    return byte_bpe.with_decoded(encoded, ranks).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), (F.sha2("decoded", 256) == F.col("digest")).alias("round_trip")
    )


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; each stage's table is written to shared storage."""
    store = run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{store}/{number}")
    return docs
