"""Alignment of two tokenizers' tokens over the same text, and how often token pairs of the two meet in a corpus.

Both token sequences of a text cover the same bytes, so each is a sparse matrix of tokens and bytes. The product of one
with the other's transpose holds an entry for each pair of tokens that overlap, and its value is the number of bytes they
share. Where tokens of both sequences end at the same byte, they are cut into groups; the matrices of tokens and groups
give the pairs that share a group in the same way. Matrices are kept as compressed rows and multiplied row by row, as
Gustavson's method does: each row of the left one picks the rows of the right one that its columns name.

No token of either kind reaches over the start of a word, so texts are cut there, and each distinct part is tokenized and
aligned once for a block of texts. A text's figures are sums over its parts. Tokenizing is the costly step, so each text's
links are kept with it: they are first counted for the whole corpus and then looked up in these counts. Frequent pairs, of
which there can only be a bounded number, are broadcast with their counts; all others meet their counts in a join.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import materialize, run_dir

#: Characters of text aligned at a time, unless one text has more.
BLOCK_CHARS = 1 << 20
#: Links looked up at a time, unless one text has more.
BLOCK_LINKS = 1 << 19
#: Parts of texts whose tokens a task remembers.
REMEMBERED = 200_000
#: A pair is frequent if it has at least this share of all links, so no more than this many pairs can be.
FREQUENT_PAIRS = 1 << 18
#: New parts that are compared at once with what their tokens stand for.
COMPARED_PARTS = 512
#: What follows an id in a written group: one of the same kind, the first of the other kind, or the next group.
MARKS = ",|;"
#: Put before each text, since the piece tokenizer starts every text with a blank.
LEAD = " "
#: Parts end before each blank between a visible character and a later one; both tokenizers start a new token there.
PARTS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+")


#: How byte-level texts are split before merging: the public pattern of the 50,257-token vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers(NamedTuple):
    """The byte-level tokenizer's ids by bytes (``a``), and the model of the piece tokenizer (``b``)."""

    a: dict[bytes, int]
    b: bytes


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Reads the JSON file of a byte-level BPE and the model file of a piece BPE. Only the session's own process does so.

    Special tokens are left out, so their strings inside texts are ordinary text.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        definition, model = json.load(a), b.read()
    special = {token["content"] for token in definition["added_tokens"]}
    byte_of = _byte_of_character()
    vocabulary = definition["model"]["vocab"].items()
    return Tokenizers({bytes(map(byte_of.__getitem__, token)): n for token, n in vocabulary if token not in special}, model)


class Rows(NamedTuple):
    """A sparse matrix of ones in compressed rows: row ``i`` has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_intervals(cls, ends: np.ndarray) -> Rows:
        """Row ``i`` covers the columns from the end of the row before it to ``ends[i]``."""
        starts = np.concatenate([[0], ends])
        return cls(starts, np.arange(starts[-1]))

    def transposed(self, width: int) -> Rows:
        """Columns as rows. Those of intervals already stand in order, so nothing has to be sorted."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=width)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), rows)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i], starts[i] + 1, ...`` of each range, ``sizes[i]`` of them, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def row_products(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, column, value)`` of the product's entries, row by row.

    Each row of ``left`` adds up the rows of ``right`` that its columns name. As the tokens of a text stand in order, so
    do the columns that a row collects, and equal ones lie side by side.
    """
    sizes = np.diff(right.starts)[left.columns]
    owner = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    row = np.repeat(owner, sizes)
    column = right.columns[_ranges(right.starts[left.columns], sizes)]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    at = np.flatnonzero(fresh)
    return row[at], column[at], np.diff(np.append(at, len(row)))


class Aligned(NamedTuple):
    """The tokens of several parts in a row over one range of bytes; ``*_first`` tell where those of each part start."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def group_ends(self) -> np.ndarray:
        """The bytes at which tokens of both kinds end."""
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(token of a, token of b, bytes they share)`` for each pair that overlaps."""
        width = int(self.a_ends[-1]) if len(self.a_ends) else 0
        return row_products(Rows.of_intervals(self.a_ends), Rows.of_intervals(self.b_ends).transposed(width))

    def groups(self) -> tuple[Rows, Rows]:
        """The tokens of each group, for either kind."""
        ends = self.group_ends()
        return tuple(
            Rows.of_intervals(np.searchsorted(token_ends, ends, side="right")) for token_ends in (self.a_ends, self.b_ends)
        )

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(token of a, token of b, 1)`` for each pair that lies in one group."""
        of_a, of_b = self.groups()
        return row_products(of_a.transposed(len(self.a)), of_b)


class Texts(NamedTuple):
    """Texts as sequences of parts: text ``i`` has the parts numbered ``order[first[i]:first[i + 1]]``."""

    parts: Aligned
    order: np.ndarray
    first: np.ndarray

    def sums(self, of_part: np.ndarray) -> np.ndarray:
        """For each text, the sum of a figure over its parts."""
        sums = np.concatenate([[0], np.cumsum(of_part[self.order])])
        return sums[self.first[1:]] - sums[self.first[:-1]]


class Reader:
    """Cuts texts into parts and tokenizes those it has not met lately."""

    def __init__(self, definitions: Tokenizers) -> None:
        # Byte-level tokens are numbered in the order of their merges, so ids serve as ranks.
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=definitions.a, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=definitions.b)
        self.bytes_a = [b""] * (max(definitions.a.values()) + 1)
        for token, number in definitions.a.items():
            self.bytes_a[number] = token
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]
        self.sizes = [np.array([len(t) for t in of]) for of in (self.bytes_a, self.bytes_b)]
        #: Every id in writing, followed by each of the marks in turn.
        self.written = [f"{n}{mark}" for mark in MARKS for n in range(max(map(len, self.sizes)))]
        #: The ids of each part by both tokenizers, in four bytes each: lists of numbers take several times that room.
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def tokens(self, parts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """The ids of each part by both tokenizers; none if one of them does not give it back byte for byte."""
        for first in range(0, len(parts), COMPARED_PARTS):
            some = parts[first : first + COMPARED_PARTS]
            # Byte-level tokens always give the text back. The others mostly do, so several parts are compared at once.
            a = list(map(self.byte_level.encode_ordinary, some))
            b = self.pieces.encode([part.removeprefix(LEAD) for part in some], num_threads=1)
            if "\n".join(some).encode() != b"\n".join(b"".join(map(self.bytes_b.__getitem__, ids)) for ids in b):
                whole = [b"".join(map(self.bytes_b.__getitem__, ids)) == part.encode() for part, ids in zip(some, b, strict=True)]
                a, b = ([ids if kept else [] for ids, kept in zip(of, whole, strict=True)] for of in (a, b))
            yield from zip(*([array("i", ids).tobytes() for ids in of] for of in (a, b)), strict=True)

    def read(self, texts: list[str]) -> Texts:
        """Texts that one of the tokenizers does not give back have no parts, like empty ones."""
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        cut = [PARTS.findall(LEAD + text) if text else [] for text in texts]
        counts = np.array([len(parts) for parts in cut])
        order = np.fromiter(map(numbers.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [part for part in numbers if part not in self.known]
        self.known.update(zip(new, self.tokens(new), strict=True))
        ids = zip(*map(self.known.__getitem__, numbers), strict=True) if numbers else ([], [])
        columns = []
        for of_part, sizes in zip(ids, self.sizes, strict=True):
            first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, of_part), np.int64, len(of_part)) // 4)])
            tokens = np.frombuffer(b"".join(of_part), np.int32).astype(np.int64)
            columns.append((tokens, first, np.cumsum(sizes[tokens])))
        (a, a_first, a_ends), (b, b_first, b_ends) = columns
        parts = Aligned(a, b, a_first, b_first, a_ends, b_ends)
        lost = Texts(parts, order, np.concatenate([[0], np.cumsum(counts)])).sums((np.diff(a_first) == 0).astype(np.int64)) > 0
        order = order[~np.repeat(lost, counts)]
        return Texts(parts, order, np.concatenate([[0], np.cumsum(np.where(lost, 0, counts))]).astype(np.int64))


def _blocks(reader: Reader, texts: pa.Array) -> Iterator[tuple[int, Texts]]:
    """Reads a column of texts in blocks of bounded size; each comes with its first row."""
    block: list[str] = []
    row = size = 0
    for i, text in enumerate(texts):
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            yield row, reader.read(block)
            block, row, size = [], i + 1, 0


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for a pair of ids; that of ``b`` is in the upper half."""
    return (b.astype(np.int64) << 32) + a


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, links, best)``: how many links of the corpus hold each id pair, and whether its ``b`` id has none with more.

    ``aligned`` comes from :func:`align`; it is read here once and again for each text's counts, so store it before.
    """
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("links"))
    folder = run_dir(aligned.sparkSession, "alignment")
    counts = materialize(counts, f"{folder}/pairs")
    b = F.shiftright("pair", 32).alias("b")
    highest = counts.groupBy(b).agg(F.max("links").alias("highest"))
    best = counts.select("*", b).join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).alias("best"))
    return materialize(best, f"{folder}/counts")


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs with at least a ``FREQUENT_PAIRS``-th of all links, in order, with their links and whether they are best."""
    total = counts.agg(F.sum("links")).first()[0] or 0
    rows = counts.filter(F.col("links") * FREQUENT_PAIRS >= total).orderBy("pair").toArrow()
    return tuple(rows[name].to_numpy() for name in ("pair", "links", "best"))


def _written_groups(parts: Aligned, written: list[str]) -> tuple[list[str], np.ndarray]:
    """For each part its groups as text, and their number. ``written`` has every id with each of ``MARKS``."""
    of_a, of_b = parts.groups()
    # Tokens of a group stand together, first those of a, then those of b.
    entries = np.empty(len(parts.a) + len(parts.b), np.int64)
    for own, tokens, before, mark in ((of_a, parts.a, of_b.starts[:-1], 1), (of_b, parts.b, of_a.starts[1:], 2)):
        marked = tokens.copy()
        marked[own.starts[1:] - 1] += mark * (len(written) // len(MARKS))
        entries[own.columns + np.repeat(before, np.diff(own.starts))] = marked
    bounds = (parts.a_first + parts.b_first).tolist()
    texts = list(map(written.__getitem__, entries.tolist()))
    groups = ["".join(texts[i:j])[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    return groups, np.diff(np.searchsorted(of_a.starts[1:], parts.a_first, side="right"))


SIZES = ["n_a", "n_b", "n_groups", "n_links"]
COUNTED = [*SIZES, "n_best", "count_sum"]


def align(
    docs: DataFrame, definitions: Tokenizers, id_column: str = "doc_id", text_column: str = "text", shared_groups: bool = False
) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, links)`` per row: how many tokens, groups and links a text has, and which.

    ``groups`` lists the ids of each group as ``a1,a2|b1``, in order, parted by semicolons. ``links`` holds the id pair of
    each pair of tokens that overlap, or with ``shared_groups`` of each that lies in one group: the ``b`` id times 2**32
    plus the ``a`` id.

    Null and empty texts, and texts that one of the tokenizers does not give back byte for byte, such as those it
    normalizes, have no tokens: zeros, an empty ``groups`` and no links. Repeated rows each give a row, null ids are kept,
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(definitions))
    names = [id_column, *SIZES, "groups", "links"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(Tokenizers(*shared.value))
        for batch in batches:
            for row, texts in _blocks(reader, batch.column(1)):
                parts, order, first = texts
                a, b, _ = parts.shared_groups() if shared_groups else parts.overlaps()
                link_first = np.searchsorted(a, parts.a_first)
                n_links = np.diff(link_first)
                written, n_groups = _written_groups(parts, reader.written)
                figures = [texts.sums(of) for of in (np.diff(parts.a_first), np.diff(parts.b_first), n_groups, n_links)]
                links = _pair(parts.a[a], parts.b[b])[_ranges(link_first[order], n_links[order])]
                ends = np.concatenate([[0], np.cumsum(figures[-1])]).astype(np.int32)
                groups = [";".join(map(written.__getitem__, order[i:j].tolist())) for i, j in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(groups)), *map(pa.array, figures),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends), pa.array(links))],
                    names,
                )

    added = [*(F.lit(0).cast("long").alias(name) for name in SIZES), F.lit("").alias("groups"), F.array().cast("array<long>").alias("links")]
    schema = docs.select(id_column, *added).schema
    return docs.select(F.col(id_column), F.col(text_column).alias("groups")).mapInArrow(scan, schema)


def with_frequent_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, ``count_sum`` and ``rare`` in place of ``links``.

    A link's count is that of its pair in ``counts``, which comes from :func:`count_pairs`. ``count_sum`` adds up the counts
    of the text's links, and ``n_best`` tells for how many of them no other partner of their ``b`` id has a higher one. Both
    leave out the links whose pairs stand in ``rare``; :func:`with_rare_links` adds these.
    """
    shared = aligned.sparkSession.sparkContext.broadcast(_frequent(counts))
    kept = [name for name in aligned.columns if name != "links"]
    names = [*kept, "n_best", "count_sum", "rare"]

    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ends = batch.column(len(kept)).offsets.to_numpy()[1:]
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + BLOCK_LINKS, side="right")))
            yield batch.slice(row, end - row)
            row = end

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, links, best = shared.value
        for batch in chain.from_iterable(map(blocks, batches)):
            of_text = batch.column(len(kept))
            first = of_text.offsets.to_numpy().astype(np.int64)
            pairs, first = of_text.values.to_numpy()[first[0] : first[-1]], first - first[0]
            at = np.searchsorted(frequent, pairs)
            known = np.append(frequent, -1)[at] == pairs
            figures = []
            for values in (best, links):
                sums = np.concatenate([[0], np.cumsum(np.append(values, 0)[at] * known)])
                figures.append(pa.array(np.diff(sums[first])))
            ends = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs[~known]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *figures, rare], names)

    added = [F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), F.col("links").alias("rare")]
    return aligned.select(*kept, "links").mapInArrow(scan, aligned.select(*kept, *added).schema)


def with_rare_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with the links of rare pairs added to ``n_best`` and ``count_sum``, without the column ``rare``.

    The rows are stored on the way; leave out or shorten ``groups`` before if it is not needed as it is.
    """
    stored = materialize(
        aligned.withColumn("_row", F.monotonically_increasing_id()), f"{run_dir(aligned.sparkSession, 'alignment')}/aligned"
    )
    rare = (
        stored.select("_row", F.explode("rare").alias("pair")).join(counts, "pair")
        .groupBy("_row").agg(F.count_if("best").alias("_best"), F.sum("links").alias("_links"))
    )
    more = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_links", F.lit(0))}
    return stored.join(rare, "_row", "left").withColumns(more).select([c for c in aligned.columns if c != "rare"])
