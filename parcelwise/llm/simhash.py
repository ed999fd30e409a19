"""Near-duplicate texts by SimHash: fingerprints that differ in few bits, found by hashing the balls around them.

A fingerprint is the majority vote of a text's word shingles over 64 bits. Two fingerprints that differ in at most
``2 * radius`` bits have a value half way between them, so their balls of that radius meet: each fingerprint emits all
its variants with up to ``radius`` flipped bits, and fingerprints that emit the same variant are linked. By the triangle
inequality such a pair never differs in more bits than allowed, so linking every fingerprint with its neighbour at a
variant is exact, and no group of copies is ever expanded into pairs.

There are about two thousand variants per text, too many to shuffle one by one. They are dealt by their leading bits
instead: a fingerprint travels once to each cell that any of its variants falls in, with the number of flips it has left
there, and the cell's task expands the rest. Cells with too many variants are split by further bits. A cell of full depth
is a single variant, which only a bounded number of fingerprints can emit, so splitting always ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import materialize, run_dir
from ..operators.components import min_label_components
from .tokens import LOWER_ASCII

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a long text takes.
HASHED_SHINGLES = 1 << 15
#: Variants that a cell should hold on average, and those beyond which it is split.
CELL_VARIANTS = 1 << 20
FULL_CELL = 1 << 22
#: Bits by which an overfull cell is split.
SPLIT_BITS = 4

_LOWER = LOWER_ASCII.tobytes()


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, ASCII letters in lower case. Every run of ``shingle`` words, joined
    by blanks, votes with its XXH64 hash, repeats included; a shorter text votes once as a whole. A bit is set if more
    than half of the votes have it. Without words the fingerprint is 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), HASHED_SHINGLES):
        parts = map(joined.__getitem__, map(slice, starts[i : i + HASHED_SHINGLES], ends[i : i + HASHED_SHINGLES]))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, parts, repeat(SEED))), np.uint8)
        votes += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, fingerprint)`` for every row; null texts have no words. Other columns are ignored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            prints = [fingerprint(text.as_py() or b"", shingle) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [id_column, "fingerprint"])

    columns = docs.select(F.col(id_column), F.col(text_column).alias("fingerprint"))
    schema = docs.select(id_column, F.lit(0).cast("long").alias("fingerprint")).schema
    return columns.mapInArrow(scan, schema)


def _flips(bits: int, most: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``most`` ones, those with fewer ones first."""
    return [sum(1 << b for b in chosen) for ones in range(most + 1) for chosen in combinations(range(bits), ones)]


def _ball(bits: int, radius: int) -> int:
    return sum(math.comb(bits, ones) for ones in range(radius + 1))


def _divide(cells: DataFrame, depth: int, further: int, radius: int) -> DataFrame:
    """``(cell, left, fingerprint)`` with cells of ``depth`` leading bits divided by the ``further`` bits after them.

    ``left`` is how many bits may still be flipped in the part of the fingerprint behind the cell's bits.
    """
    if not further:
        return cells
    flips = F.explode(F.lit(_flips(further, radius)).cast("array<long>"))
    moved = cells.withColumn("flips", flips).withColumn("left", F.col("left") - F.bit_count("flips"))
    bits = F.shiftrightunsigned("fingerprint", BITS - depth - further).bitwiseAND((1 << further) - 1)
    cell = F.shiftleft("cell", further).bitwiseOR(bits.bitwiseXOR(F.col("flips")))
    return moved.filter("left >= 0").select(cell.alias("cell"), "left", "fingerprint")


def _variants(depth: int, radius: int) -> Column:
    """How many variants of a row fall in its cell."""
    return F.element_at(F.lit([_ball(BITS - depth, left) for left in range(radius + 1)]), F.col("left").cast("int") + 1)


def _linked(cells: DataFrame, depth: int, radius: int) -> DataFrame:
    """``(fingerprint, lead)``: fingerprints of each cell that are connected there, with the first of them."""
    rest = BITS - depth

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        prints = cell["fingerprint"].to_numpy()
        left = cell["left"].to_numpy()
        flips = np.array(_flips(rest, int(left.max())), np.uint64)
        tails = prints.view(np.uint64) & np.uint64((1 << rest) - 1)
        values, owners = [], []
        for budget in np.unique(left):
            of_budget = np.flatnonzero(left == budget)
            mine = flips[: _ball(rest, int(budget))]
            values.append((tails[of_budget][:, None] ^ mine).ravel())
            owners.append(np.repeat(of_budget.astype(np.int32), len(mine)))
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(values)
        values, owners = values[order], owners[order]
        same = np.flatnonzero(values[1:] == values[:-1])
        pairs = np.unique(owners[same].astype(np.int64) * len(prints) + owners[same + 1])
        a, b = pairs // len(prints), pairs % len(prints)
        lead = np.arange(len(prints))
        while (lead[a] != lead[b]).any():
            lower = np.minimum(lead[a], lead[b])
            for side in (lead[a], lead[b], a, b):
                np.minimum.at(lead, side, lower)
            lead = lead[lead]
        moved = lead != np.arange(len(prints))
        return pd.DataFrame({"fingerprint": prints[moved], "lead": prints[lead[moved]]})

    return cells.groupBy("cell").applyInPandas(link, "fingerprint long, lead long")


def fingerprint_links(prints: DataFrame, radius: int = 2, cell_variants: int = CELL_VARIANTS, full_cell: int = FULL_CELL) -> DataFrame:
    """``(fingerprint, lead)`` edges that connect all fingerprints differing in at most ``2 * radius`` bits.

    ``prints`` has distinct fingerprints in a column of that name. ``cell_variants`` and ``full_cell`` set how finely the
    work is divided and do not change which fingerprints are connected.
    """
    folder = run_dir(prints.sparkSession, "simhash")
    full_cell = max(full_cell, _ball(BITS, radius))
    wanted = prints.count() * _ball(BITS, radius) / cell_variants
    further = min(BITS // 2, math.ceil(math.log2(max(wanted, 1))))
    cells = prints.select(F.lit(0).cast("long").alias("cell"), F.lit(radius).alias("left"), "fingerprint")
    depth, links = 0, None
    while True:
        cells = _divide(cells, depth, further, radius)
        depth += further
        full = cells.groupBy("cell").agg(F.sum(_variants(depth, radius)).alias("n")).filter(F.col("n") > full_cell).select("cell")
        full = materialize(full, f"{folder}/full{depth}")
        last = depth == BITS or full.isEmpty()
        found = _linked(cells if last else cells.join(full, "cell", "left_anti"), depth, radius)
        links = found if links is None else links.unionByName(found)
        if last:
            return links.distinct()
        cells = materialize(cells.join(full, "cell", "left_semi"), f"{folder}/cells{depth}")
        further = min(SPLIT_BITS, BITS - depth)


def simhash_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, radius: int = 2
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: the families of texts with like fingerprints.

    Two rows link when their fingerprints (see :func:`fingerprint`) differ in at most ``2 * radius`` bits;
    ``component_id`` is the smallest id reachable over links. Null, empty and blank texts have the fingerprint 0 and link
    like any other. Rows that repeat an id each give a row. Rows with a null id link too, but never name a family, so a
    family of them alone has a null ``component_id``. Other columns are ignored. An empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, id_column, text_column, shingle), f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    labels = min_label_components(fingerprint_links(distinct.select("fingerprint"), radius), [], "fingerprint", "lead")
    family = distinct.join(labels.withColumnRenamed("vertex", "fingerprint"), "fingerprint")
    smallest = family.groupBy("label").agg(F.min("first").alias("smallest"))
    named = distinct.join(labels.join(smallest, "label").withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.when(F.col("label").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id")
    )
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
