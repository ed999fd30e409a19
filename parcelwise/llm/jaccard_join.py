"""Near-duplicate texts: the links between documents whose shingle sets have a high Jaccard similarity.

A token-group matrix keeps the join exact without comparing all pairs. Similar documents are put into groups, each
group stores the union of its members' tokens (here: hashed word shingles), and a query document opens a group, that
is, compares itself with the members, only if it shares enough tokens with that union to be similar to any of them.

1. **Which groups a query meets.** Two sets of similarity ``t`` differ in at most ``(1-t)/t`` times the smaller size.
   Tokens are dealt by hash into more parts than that, so similar documents agree in at least one whole part. The hash
   of a part's tokens is a key; only documents that share a key can be similar. Keys are made per size class, and a
   document takes part in the classes that partners of its size can fall in.
2. **Groups.** A document is compared with two earlier documents it shares keys with. Links found this way
   form clusters, which are cut into groups of bounded size.
3. **Bound and open.** Documents that still share a key with a group of another cluster are held against the group's
   token union; groups that qualify are opened and their members compared. Pairs inside one cluster are already
   connected and need no comparison, so large families of copies never cost all their pairs.

Exact copies are represented by one document throughout. Tokens are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..context import materialize, run_dir
from ..operators.components import min_label_components
from . import filters
from .tokens import SPACED_WORDS, hash_words, mix, shingle_sets, slices

#: Each size class ends at this power of the largest size ratio that similar sets can have.
CLASS_RATIO_POWER = 3
#: Parts added to the necessary number, as a share of it. Similar documents then agree in many parts, which tells them from
#: those that only share a passage, and a document may have some parts without tokens.
SPARE_PARTS = 0.3
#: Documents per group of the matrix, on average at most; it bounds the size of a stored token union.
GROUP_DOCS = 32


class SizeClasses:
    """Classes of set sizes with the number of hash parts each needs."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * (100 / percent) ** CLASS_RATIO_POWER)))
        self.bounds = np.array(bounds)
        #: By how many tokens, and so in how many parts at most, similar sets of a class can differ.
        self.differ = (100 - percent) * (self.bounds[1:] - 1) // percent
        self.spare = np.where(self.differ > 0, np.ceil(SPARE_PARTS * self.differ), 0).astype(np.int64)
        self.parts = self.differ + 1 + self.spare

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sizes, side="right") - 1

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)


def part_keys(
    text: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, classes: SizeClasses
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, key)`` for each filled part of each text, in each size class the text takes part in.

    The third array has for each text how many keys it must share with any similar one.

    ``text`` and ``tokens`` list the distinct tokens by text; ``sizes`` counts them. If a pair agrees in no filled part,
    it agrees in more empty parts than are spare; texts with that many empty parts get keys for these as well.
    """
    own = classes.of(np.maximum(sizes, 1))
    lowest = classes.of(np.maximum(classes.smallest_partner(sizes), 1))
    texts, keys = [], []
    needed = np.full(len(sizes), np.iinfo(np.int64).max)
    for lower in range(int((own - lowest).max(initial=0)) + 1):
        of_class = own - lower
        takes_part = (sizes > 0) & (of_class >= lowest)
        parts = np.where(takes_part, classes.parts[of_class], 1)
        chosen = takes_part[text]
        t, h = text[chosen], tokens[chosen]
        part = ((h >> np.uint64(32)) * parts[t].astype(np.uint64)) >> np.uint64(32)
        first_part = np.concatenate([[0], np.cumsum(np.where(takes_part, parts, 0))])
        cell = first_part[t] + part.astype(np.int64)
        filled = np.zeros(first_part[-1], bool)
        filled[cell] = True
        sums = np.zeros(first_part[-1], np.uint64)
        order = np.argsort(cell, kind="stable")
        if len(order):
            starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
            sums[cell[order][starts]] = np.add.reduceat(mix(h[order] + np.uint64(1)), starts)
        owner = np.repeat(np.arange(len(sizes)), np.where(takes_part, parts, 0))
        empty = np.bincount(owner[~filled], minlength=len(sizes))
        # A text of this size differs from a similar one in no more tokens than this, often fewer than its class allows.
        differ = np.minimum(classes.differ[of_class], (100 - classes.percent) * sizes // classes.percent)
        agreeing = np.bincount(owner[filled], minlength=len(sizes)) - differ
        needed = np.where(takes_part, np.minimum(needed, np.maximum(agreeing, 1)), needed)
        wanted = filled | (empty > classes.spare[of_class])[owner]
        index = np.arange(len(owner)) - first_part[owner]
        key = mix(mix(sums + index.astype(np.uint64)) + of_class[owner].astype(np.uint64))
        texts.append(owner[wanted])
        keys.append(key[wanted])
    return np.concatenate(texts), np.concatenate(keys), needed


def _profiles(docs: DataFrame, id_column: str, text_column: str, shingle: int, percent: int) -> DataFrame:
    """Per document: set size, two digests of the set, its part keys, and how many of them similar documents share."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                text, tokens = shingle_sets(hash_words(data, offsets, SPACED_WORDS), shingle)
                sizes = np.bincount(text, minlength=n)
                first = np.concatenate([[0], np.cumsum(sizes)])
                digests = []
                for seed in (3, 5):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(seed)))])
                    digests.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
                owner, keys, needed = part_keys(text, tokens, sizes, classes)
                keys = keys[np.argsort(owner, kind="stable")]
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(sizes), *map(pa.array, digests), pa.array(needed),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))],
                    ["id", "size", "digest", "digest2", "needed", "keys"],
                )

    schema = "id long, size long, digest long, digest2 long, needed long, keys array<long>"
    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(scan, schema)


def _token_sets(docs: DataFrame, id_column: str, text_column: str, shingle: int, wanted: DataFrame) -> DataFrame:
    """``(id, tokens)`` with the sorted token hashes, as bytes, of at least the documents in ``wanted``."""
    key = F.xxhash64("id").alias("key")
    members = filters.build(wanted.select(key))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(filters.contains(members.value, batch.column(2).to_numpy())))
            for row, data, offsets in slices(batch.column(1)):
                text, tokens = shingle_sets(hash_words(data, offsets, SPACED_WORDS), shingle)
                ends = 8 * np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(offsets) - 1))])
                sets = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(tokens.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), sets.cast(pa.binary())], ["id", "tokens"]
                )

    columns = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column))
    return columns.filter("id is not null").select("*", key).mapInArrow(scan, "id long, tokens binary")


def _overlapping(pairs: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose ``left`` and ``right`` token sets are similar; both columns are dropped.

    ``right`` may also be a union of sets, with the size of the smallest one in ``right_size``. Rows then stay if ``left``
    shares as many tokens with the union as it would have to share with a set of that size.
    """
    kept = [c for c in pairs.columns if c not in ("left", "right", "right_size")]
    if "right_size" not in pairs.columns:
        pairs = pairs.withColumn("right_size", F.expr("length(right) div 8"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, bool)
            columns = batch.column("left"), batch.column("right"), batch.column("right_size").to_pylist()
            for i, (left, right, right_size) in enumerate(zip(*columns, strict=True)):
                a = np.frombuffer(left.as_buffer(), np.uint64)
                b = np.frombuffer(right.as_buffer(), np.uint64)
                at = np.searchsorted(b, a)
                common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                similar[i] = (100 + percent) * common >= percent * (len(a) + right_size)
            yield batch.select(kept).filter(pa.array(similar))

    schema = pairs.select(*kept).schema
    return pairs.select(*kept, "left", "right", "right_size").mapInArrow(compare, schema)


def _unions(members: DataFrame) -> DataFrame:
    """``(group, right, right_size)``: the sorted distinct tokens of each group's members, and the smallest set's size."""

    def unite(pdf):
        tokens = np.unique(np.frombuffer(b"".join(pdf["tokens"]), np.uint64))
        return pdf.head(1)[["group"]].assign(right=tokens.tobytes(), right_size=pdf["tokens"].str.len().min() // 8)

    alone = members.filter("members = 1").select("group", F.col("tokens").alias("right"), F.expr("length(tokens) div 8").alias("right_size"))
    several = members.filter("members > 1").select("group", "tokens")
    return alone.unionByName(several.groupBy("group").applyInPandas(unite, "group long, right binary, right_size long"))


def near_duplicate_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id)`` per document: the families of near-duplicate texts.

    Words are runs of anything but ASCII white space, ASCII letters in lower case; a document's set holds its distinct
    runs of ``shingle`` words, or its whole word sequence if it has fewer. Two documents link when their sets' Jaccard
    similarity is ``percent`` hundredths or more; ``component_id`` is the smallest id reachable over links. Documents
    without words (null, empty or blank text) have an empty set and link with nothing. Rows that repeat an id each give
    a row and count as one document that links if any of its texts does. Rows with a null id link with nothing.
    Other columns are ignored. An empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "near_duplicates")
    profiles = materialize(_profiles(docs, id_column, text_column, shingle, percent), f"{folder}/profiles")
    copies = profiles.filter("size > 0 and id is not null").groupBy("size", "digest", "digest2").agg(F.min("id").alias("first"))

    # Keys that several documents share; the smallest id of a key also is the first of its exact copies.
    # A window finds both with one shuffle of the keys, the largest table here.
    keys = profiles.filter("id is not null").select("id", "needed", F.explode("keys").alias("key"))
    of_key = Window.partitionBy("key")
    shared = keys.withColumns({"lead": F.min("id").over(of_key), "last": F.max("id").over(of_key)}).filter("lead < last")
    hits = shared.drop("last").distinct().join(copies.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    # A document that shares fewer keys with all others together than with any similar one has no links.
    hits = hits.withColumn("hits", F.count("*").over(Window.partitionBy("id"))).filter("hits >= needed").drop("hits")
    hits = materialize(hits, f"{folder}/hits")

    # Two comparisons per document: with the earlier document that it shares most keys with, and with the first of all,
    # which in a large family of copies is the same for nearly every member.
    leads = (
        hits.filter("lead < id").groupBy("id", "lead").count()
        .groupBy("id").agg(F.max(F.struct("count", (-F.col("lead")).alias("back"))).alias("most"), F.min("lead").alias("first"))
        .select("id", F.explode(F.array_distinct(F.array(-F.col("most.back"), "first"))).alias("lead"))
    )
    leads = materialize(leads, f"{folder}/leads")
    wanted = hits.select("id").distinct()
    sets = materialize(_token_sets(docs, id_column, text_column, shingle, wanted), f"{folder}/sets")
    left, right = sets.withColumnRenamed("tokens", "left"), sets.withColumnsRenamed({"id": "lead", "tokens": "right"})
    right = right.join(leads.select("lead").distinct(), "lead", "left_semi")
    links = materialize(_overlapping(leads.join(left, "id").join(right, "lead"), percent).distinct(), f"{folder}/links")

    # Clusters along these links, cut into groups of bounded size.
    vertices = wanted.select("id", F.col("id").alias("lead")).unionByName(links.select("id", "lead"))
    clusters = min_label_components(vertices, [], "id", "lead").select(F.col("vertex").alias("id"), F.col("label").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    cut = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / GROUP_DOCS))
    grouped = materialize(
        clusters.join(sizes, "cluster").withColumn("group", F.xxhash64("cluster", cut)), f"{folder}/groups"
    )

    # Documents that share enough keys with a group of another, larger cluster: bound, then open.
    rank = F.struct("members", "cluster").alias("rank")
    placed = hits.select("id", "key", "needed").join(grouped, "id")
    spread = placed.groupBy("key").agg(F.min("cluster").alias("a"), F.max("cluster").alias("b"), F.count("*").alias("common"))
    placed = placed.join(spread.filter("a < b"), "key").select("key", "id", "needed", "group", rank, "common")
    placed = materialize(placed, f"{folder}/mixed")
    # Of a document's keys, it shares so many with a similar one that it must meet it at its rarest keys, without the last
    # ``needed - 1`` of them. The keys of a common passage are the most frequent ones and mostly stay out of this join.
    rarest = Window.partitionBy("id").orderBy("common", "key")
    ranked = placed.withColumns({"place": F.row_number().over(rarest), "keys": F.count("*").over(Window.partitionBy("id"))})
    targets = placed.select("key", "group", F.col("rank").alias("over")).distinct()
    met = ranked.filter("place <= keys - needed + 1").select("key", "id", "rank").join(targets, "key").filter("rank < over")
    own = placed.groupBy("id", "needed").agg(F.collect_list("key").alias("own"))
    theirs = placed.groupBy("group").agg(F.collect_set("key").alias("theirs"))
    queries = (
        met.select("id", "group").distinct().join(own, "id").join(theirs, "group")
        .filter(F.size(F.array_intersect("own", "theirs")) >= F.col("needed")).select("id", "group")
    )
    queries = materialize(queries, f"{folder}/queries")
    opened_groups = grouped.select("id", "group", "members").join(queries.select("group").distinct(), "group", "left_semi")
    members = materialize(opened_groups.join(sets, "id"), f"{folder}/members")
    bounded = queries.join(left, "id").join(_unions(members), "group")
    opened = materialize(_overlapping(bounded, percent).distinct(), f"{folder}/opened")
    met = members.select("group", F.col("id").alias("lead"), F.col("tokens").alias("right"))
    pairs = opened.join(left, "id").join(met, "group").drop("group")
    more = _overlapping(pairs, percent).distinct()

    edges = clusters.select("id", F.col("cluster").alias("lead")).unionByName(more.select("id", "lead"))
    labels = min_label_components(edges, [], "id", "lead").select(F.col("vertex").alias("first"), "label")
    return (
        profiles.drop("keys")
        .join(copies, ["size", "digest", "digest2"], "left")
        .join(labels, "first", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("label", "first", "id")).alias("component_id"),
        )
    )


def keep_one_per_family(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each family of near duplicates; columns are unchanged.

    Documents without words and rows with a null id are in no family and stay.
    """
    families = near_duplicate_components(docs, shingle=shingle, percent=percent)
    dropped = families.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
