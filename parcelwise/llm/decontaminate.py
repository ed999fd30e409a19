"""Benchmark passages in training texts: an exact containment join with a prefix filter.

An item is held as windows of ten consecutive words. A text contains a window only if it contains every shingle (run of
up to three words) of it, so one shingle per window is enough to find all candidates: the rarest in the corpus. The
place of that shingle in the window then fixes where the window would lie in the text; windows that would reach over the
text's ends are dropped, and the rest are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import materialize, run_dir
from . import filters
from .tokens import ALPHANUMERIC_WORDS, Words, hash_words, shingle_hashes, slices

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _windows(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(item_id, words)``: the word hashes of each window; an item with fewer words, but not none, is one window."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                hashes, first = hash_words(data, offsets, ALPHANUMERIC_WORDS)
                found = [
                    (batch.column(0)[row + i], hashes[start : min(start + WINDOW_WORDS, first[i + 1])].view(np.int64).tolist())
                    for i in range(len(first) - 1)
                    for start in range(first[i], max(first[i + 1] - WINDOW_WORDS + 1, min(first[i] + 1, first[i + 1])))
                ]
                ids, words = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.as_py() for i in ids], pa.string()), pa.array(words, pa.list_(pa.int64()))], ["item_id", "words"]
                )

    columns = items.select(F.col(id_column).cast("string"), F.col(text_column))
    return columns.mapInArrow(scan, "item_id string, words array<long>")


def _shingles(windows: DataFrame) -> DataFrame:
    """``(words, at, shingle)``: the shingles of each distinct window, hashed as in texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, shingles = [], [], []
            for i, words in enumerate(batch.column(0).to_pylist()):
                run = Words(np.array(words, np.int64).view(np.uint64), np.array([0, len(words)]))
                hashes = shingle_hashes(run, min(SHINGLE_WORDS, len(words)))[1].view(np.int64)
                rows += [i] * len(hashes)
                places += range(len(hashes))
                shingles += hashes.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(shingles, pa.int64())],
                ["words", "at", "shingle"],
            )

    return windows.select("words").distinct().mapInArrow(scan, "words array<long>, at int, shingle long")


def _found(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first row, its words, and places and hashes of the shingles that may be in the filter."""
    for row, data, offsets in slices(texts):
        words = hash_words(data, offsets, ALPHANUMERIC_WORDS)
        places, hashes = [], []
        for size in range(1, SHINGLE_WORDS + 1):
            text, shingles = shingle_hashes(words, size)
            chosen = np.flatnonzero(filters.contains(table, shingles))
            # A text loses size - 1 shingle places at its end against its words.
            lost = np.concatenate([[0], np.cumsum(np.minimum(np.diff(words.first), size - 1))])
            places.append(chosen + lost[text[chosen]])
            hashes.append(shingles[chosen])
        yield row, words, np.concatenate(places), np.concatenate(hashes)


def _shingle_counts(texts: DataFrame, members) -> DataFrame:
    """``(shingle, count)`` over all texts, for shingles in the filter."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, hashes in _found(batch.column(0), members.value):
                values, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "count"])

    return texts.mapInArrow(scan, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))


def _candidates(texts: DataFrame, members) -> DataFrame:
    """Per ``(key, text)`` row its word count and, for each shingle in the filter, the words around it."""
    reach = WINDOW_WORDS - 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(-reach, reach + 1)
        for batch in batches:
            for row, words, places, hashes in _found(batch.column(1), members.value):
                n = len(words.first) - 1
                order = np.argsort(places, kind="stable")
                places, hashes = places[order], hashes[order]
                owner = np.searchsorted(words.first, places, side="right") - 1
                padded = np.concatenate([np.zeros(reach, np.uint64), words.hashes, np.zeros(reach, np.uint64)])
                near = padded[(places + reach)[:, None] + around].view(np.int64).ravel()
                found = pa.StructArray.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array((places - words.first[owner]).astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1, dtype=np.int32) * len(around)), pa.array(near)),
                    ],
                    ["shingle", "place", "near"],
                )
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends), found)],
                    ["key", "n_words", "found"],
                )

    return texts.mapInArrow(
        scan, "key long, n_words long, found array<struct<shingle: long, place: int, near: array<long>>>"
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """``(id, n_words, spans, item_ids)`` per document: where benchmark items occur, and which.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case for A-Z. ``spans`` holds the start
    and length, in words, of every window found, in order; ``item_ids`` the items with a window in the text, sorted as
    strings. Null and empty texts have no words, spans or items; items without words or id are never found. Items that
    repeat count once. Each repeated document row gets its own, equal result. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "contamination")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    windows = _windows(items.filter(F.col(item_column).isNotNull()), item_column, text_column)
    windows = materialize(windows.distinct(), f"{folder}/windows")
    shingles = materialize(_shingles(windows), f"{folder}/shingles")
    counts = _shingle_counts(texts.select("text"), filters.build(shingles.select("shingle").distinct()))
    rarest = (
        shingles.join(counts, "shingle")
        .groupBy("words").agg(F.min(F.struct("count", "shingle", "at")).alias("rarest"))
        .select("words", "rarest.shingle", "rarest.at")
    )
    rarest = materialize(rarest, f"{folder}/rarest")
    scanned = _candidates(texts.select("key", "text"), filters.build(rarest.select("shingle").distinct()))
    scanned = materialize(scanned, f"{folder}/scanned")

    start, length = F.col("place") - F.col("at"), F.size("words")
    matches = (
        scanned.filter(F.size("found") > 0).select("key", "n_words", F.inline("found"))
        .join(rarest, "shingle")
        .filter((start >= 0) & (start + length <= F.col("n_words")))
        .filter(F.slice("near", F.lit(WINDOW_WORDS) - F.col("at"), length) == F.col("words"))
        .select("key", start.alias("start"), length.alias("length"), "words")
        .distinct()
    )
    matches = materialize(matches, f"{folder}/matches")
    spans = matches.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    found = (
        matches.select("key", "words").distinct().join(windows, "words")
        .groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    measured = scanned.select("key", "n_words").distinct().join(spans, "key", "left").join(found, "key", "left")
    return texts.select("id", "key").join(measured, "key").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("spans", F.expr("CAST(array() AS array<struct<start: int, length: int>>)")).alias("spans"),
        F.coalesce("item_ids", F.expr("CAST(array() AS array<string>)")).alias("item_ids"),
    )


def covered_words(spans: str = "spans") -> F.Column:
    """How many words lie in at least one of the ordered ``spans``."""
    return F.expr(
        f"""aggregate({spans}, struct(0 AS reached, 0L AS words), (a, s) -> struct(
            greatest(a.reached, s.start + s.length) AS reached,
            a.words + greatest(0, s.start + s.length - greatest(a.reached, s.start)) AS words), a -> a.words)"""
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item; columns are unchanged."""
    hit = find_contamination(docs, items).filter(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)
