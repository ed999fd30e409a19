"""Byte-level BPE encoding and decoding by database queries inside each task.

A text is first split into pieces (words, numbers, punctuation, white space). Every distinct piece that a task has not
met lately becomes a row in an in-memory DuckDB database, holding its tokens in order, at first one per byte. A recursive
query joins neighbouring tokens with the merge table and contracts each piece's leftmost pair of lowest rank, until no
piece has a pair left. Decoding joins token ids with their bytes and aggregates these in order.
"""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import mix

#: Characters split and encoded at a time; it bounds a task's memory, apart from its longest text.
SLICE_CHARS = 1 << 20
#: Pieces whose tokens a task remembers, at most twice this number.
REMEMBERED = 250_000
#: Token ids decoded in one query, unless one text has more.
DECODED_TOKENS = 1 << 20
DATABASE = {"threads": 1, "memory_limit": "300MB"}

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Endings split off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: one base64 token and its rank per line. Only the session's own process reads it."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = LETTER if category == "L" else NUMBER
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = SPACE
    return kinds


def split_pieces(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in ``codes``, the code points of several texts in a row.

    A piece is a run of letters, of numbers or of other characters, each with one blank before it if there is one, an
    apostrophe with one of ``ENDINGS``, or white space; of a longer white space before a word, the last character
    belongs to the word if it is a blank and is a piece of its own if not.
    """
    n = len(codes)
    kinds = _kinds()[codes]
    new_text = np.zeros(n + 1, bool)
    new_text[text_starts] = True
    new_text[n] = True
    starts = new_text[:n].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word starts a piece; a blank takes the word along.
    before_word = np.zeros(n, bool)
    before_word[:-1] = (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~new_text[1:n]
    joined = np.flatnonzero(before_word & (codes == 0x20))
    starts[joined + 1] = False
    marks = np.flatnonzero(starts & (codes == ord("'")))
    starts |= before_word
    for ending in ENDINGS:
        size = len(ending)
        fits = marks[marks + size < n]
        for i, letter in enumerate(ending, 1):
            fits = fits[(codes[fits + i] == ord(letter)) & ~new_text[fits + i]]
        starts[fits + 1] = False
        after = fits + size + 1
        after = after[after < n]
        starts[after] = True
        # The rest of the word is a piece of its own, and no other ending is tried at this apostrophe.
        marks = np.setdiff1d(marks, fits, assume_unique=True)
    return np.flatnonzero(starts)


class Coder:
    """A task's database with the vocabulary, and the pieces it encoded lately."""

    MERGE_ALL = """
        WITH RECURSIVE steps AS (
            SELECT word, ids, false AS done FROM pieces
            UNION ALL
            (WITH pairs AS (
                SELECT word, place, ids[place]::BIGINT * 16777216 + ids[place + 1] AS pair
                FROM (SELECT word, ids, unnest(range(1, len(ids))) AS place FROM steps WHERE NOT done)),
            best AS (
                SELECT word, min(merged::BIGINT * 4294967296 + place) AS first
                FROM pairs JOIN merges USING (pair) GROUP BY word)
            SELECT s.word,
                CASE WHEN first IS NULL THEN ids
                     ELSE ids[:first % 4294967296 - 1] || [(first // 4294967296)::INT] || ids[first % 4294967296 + 2:] END,
                first IS NULL
            FROM steps s LEFT JOIN best b ON s.word = b.word WHERE NOT done))
        SELECT ids FROM steps WHERE done ORDER BY word"""

    DECODE_ALL = """
        SELECT string_agg(bytes, '' ORDER BY place) AS bytes
        FROM (SELECT text, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM encoded) JOIN tokens USING (id)
        GROUP BY text ORDER BY text"""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.database = duckdb.connect(config=DATABASE)
        merges = [
            ((ranks[token[:i]] << 24) + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._store("merges", pair=pa.array([m[0] for m in merges], pa.int64()), merged=pa.array([m[1] for m in merges], pa.int32()))
        # Bytes are kept as characters of the same number, since only texts can be aggregated.
        self._store("tokens", id=pa.array(ranks.values(), pa.int32()), bytes=pa.array([t.decode("latin-1") for t in ranks]))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.recent: dict[int, np.ndarray] = {}
        self.older: dict[int, np.ndarray] = {}

    def _store(self, name: str, **columns: pa.Array) -> None:
        given = pa.table(columns)
        self.database.register("given", given)
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The token ids of each piece."""
        ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        self._store("pieces", word=pa.array(np.arange(len(pieces))), ids=pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
        merged = self.database.sql(self.MERGE_ALL).to_arrow_table()["ids"].combine_chunks()
        ends = merged.offsets.to_numpy()
        return np.split(merged.values.to_numpy(), ends[1:-1])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) for t in texts])
        text_starts = np.concatenate([[0], np.cumsum(lengths)])
        starts = split_pieces(codes, text_starts[:-1][lengths > 0])
        if not len(starts):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        ends = np.append(starts[1:], len(codes))
        keys, first, index = np.unique(_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        found = [self.recent.get(k) for k in keys.tolist()]
        missing = []
        for i, key in enumerate(keys.tolist()):
            if found[i] is None:
                found[i] = self.older.get(key)
                if found[i] is None:
                    missing.append(i)
        if missing:
            new = [joined[a:b].encode() for a, b in zip(starts[first[missing]].tolist(), ends[first[missing]].tolist(), strict=True)]
            for i, ids in zip(missing, self.merge(new), strict=True):
                found[i] = ids.copy()
        self.recent.update(zip(keys.tolist(), found, strict=True))
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        sizes = np.array([len(f) for f in found])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        counts = sizes[index]
        token_ends = np.concatenate([[0], np.cumsum(counts)])
        take = np.arange(token_ends[-1]) + np.repeat(offsets[:-1][index] - token_ends[:-1], counts)
        text_ends = token_ends[np.searchsorted(starts, text_starts)]
        return pa.ListArray.from_arrays(pa.array(text_ends.astype(np.int32)), pa.array(np.concatenate(found)[take]))

    def decode(self, encoded: pa.Array) -> list[bytes]:
        """The bytes of each list of token ids; null and empty lists have none."""
        filled = [i for i, size in enumerate(encoded.value_lengths().to_pylist()) if size]
        decoded = [b""] * len(encoded)
        if filled:
            self._store("encoded", text=pa.array(filled), ids=encoded.take(pa.array(filled)))
            rows = self.database.execute(self.DECODE_ALL).fetchall()
            for i, (text,) in zip(filled, rows, strict=True):
                decoded[i] = text.encode("latin-1")
        return decoded


def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece."""
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(starts, ends - starts).astype(np.uint64)
    values = mix(codes.astype(np.uint64) + (place << np.uint64(32)) + np.uint64(1))
    return mix(np.add.reduceat(values, starts))


_coders: dict[str, Coder] = {}


def _digest(ranks: dict[bytes, int]) -> str:
    return hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()


def _coder(digest: str, ranks: Broadcast) -> Coder:
    """The worker process's coder for the vocabulary of that digest; later tasks of the process find it ready."""
    if digest not in _coders:
        _coders.clear()
        _coders[digest] = Coder(ranks.value)
    return _coders[digest]


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(id, *keep, ids)`` with the token ids of every whole text, in order; null and empty texts have none.

    ``ranks`` is a vocabulary with a token for every byte; special tokens are ordinary text. Repeated rows each get a
    row, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    digest = _digest(ranks)
    names = [id_column, *keep]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(digest, shared)
        for batch in batches:
            block: list[str] = []
            first = size = 0
            for row, text in enumerate(batch.column("text")):
                block.append(text.as_py() or "")
                size += len(block[-1])
                if size >= SLICE_CHARS or row == batch.num_rows - 1:
                    kept = batch.slice(first, len(block)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*kept, coder.encode(block)], [*names, "ids"])
                    block, first, size = [], row + 1, 0

    kept = docs.select(id_column, *keep)
    schema = kept.withColumn("ids", F.array().cast("array<int>")).schema
    return docs.select(id_column, *keep, F.col(text_column).alias("text")).mapInArrow(scan, schema)


def with_decoded(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the token ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    digest = _digest(ranks)
    columns = [c for c in encoded.columns if c != "decoded"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(digest, shared)
        for batch in batches:
            ids = batch.column(ids_column)
            sizes = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            first = 0
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(sizes, before + DECODED_TOKENS, side="right")))
                decoded = pa.array(coder.decode(ids.slice(first, end - first)), pa.binary())
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*columns, "decoded"])
                first = end

    schema = encoded.select(*columns, F.lit(None).cast("binary").alias("decoded")).schema
    return encoded.select(*columns).mapInArrow(scan, schema)
