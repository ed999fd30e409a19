"""Corpus jobs: each reads tables of a folder of Parquet files, applies one operator to all rows, and returns its result.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import materialize, read_table, run_dir
from . import (
    alignment, archives, byte_bpe, chat, decontaminate, jaccard_join, language, line_dedup, periodic, quality, sharding,
    simhash, toxicity,
)

SHARDS = [f"shard-{n:03d}" for n in range(64)]
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The two tokenizers that are aligned.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOXIC_FROM = 0.3


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The family of near-duplicate texts each document belongs to: four-word shingles, similarity 0.85."""
    return jaccard_join.near_duplicate_components(read_table(spark, folder, "documents"), shingle=4, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard each document is placed on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return sharding.assign_shards(docs, "doc_id", SHARDS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in passages of which items."""
    found = decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.covered_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of the line-first quality rules for each document."""
    return quality.measure(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives and read back through the capture index, in its order."""
    store = run_dir(spark, "archives")
    archives.write_archives(read_table(spark, folder, "pages"), store)
    return archives.capture_index(archives.read_runs(spark, store)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation from each speaker's point of view, with the spans to learn."""
    return chat.perspectives(read_table(spark, folder, "conversations"))


def _fold() -> Column:
    """Documents are dealt by id into four folds; fold 2 is never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, by a grammar learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grammar = toxicity.learn_grammar(docs, read_table(spark, folder, "labels").filter(_fold() != 2))
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id", (_fold() == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles learned from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    learned = language.learn_languages(docs.filter(_fold() != 2))
    return language.identify(docs, learned).select("doc_id", (_fold() == 2).alias("held_out"), "lang_pred", "score")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat a passage found earlier in the corpus."""
    return line_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them.

    ``vocabulary`` is a rank file; by default it is looked up in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.with_decoded(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fingerprint_families(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the family of documents it belongs to: at most four differing bits per link."""
    found = simhash.simhash_components(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_alignments(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common these pairs are in all documents.

    Both vocabulary files are by default looked up in the folder that TOKENIZER_DIR names.
    """
    paths = [given or os.path.join(os.environ["TOKENIZER_DIR"], name) for given, name in ((byte_level, BYTE_LEVEL), (pieces, PIECES))]
    definitions = alignment.read_tokenizers(*paths)
    docs = read_table(spark, folder, "documents")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align(docs, definitions).withColumn("groups_sha256", digest).drop("groups")
    aligned = materialize(aligned, f"{run_dir(spark, 'alignment')}/links")
    counts = alignment.count_pairs(aligned)
    counted = alignment.with_rare_links(alignment.with_frequent_links(aligned, counts), counts)
    return counted.select("doc_id", *alignment.COUNTED, "groups_sha256")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How often the texts of ``docs`` repeat themselves, the longest such run of each, and digests of all runs and of
    the text without repeats."""
    size, start, period = (F.col(f"longest.{name}") for name in ("length", "start", "period"))
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic.collapse_runs(docs).withColumn("longest", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        size.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * size / -period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
