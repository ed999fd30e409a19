"""Periodic runs in texts: stretches of words that repeat with a short period, as left by broken pages and generators.

The words of a text are compared with themselves along diagonals: on the diagonal of lag ``q`` lie the words that equal
the one ``q`` places earlier. Reading a text word by word, each word's earlier occurrence extends the match on its
diagonal or starts a new one, and a diagonal that ends is emitted at once if the stretch it covers is long enough.

Only few diagonals are ever active. A run of period ``q`` repeats at least ``LEAST_REPEATS`` times, so inside it any
sequence of ``2q`` to ``3q`` words last occurred exactly ``q`` places earlier. For each range of lags it is therefore
enough to look up the latest earlier occurrence of a word together with a fixed number of words before it. Texts leave
the search once too few of their words recur in this way. The work per text grows with its length, not with its square,
even if it holds a single word a million times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least this often, and at least this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Words of several texts that are searched together; a longer text is searched alone.
BLOCK_WORDS = 1 << 17


def _latest_earlier(names: np.ndarray, size: int, span: int, ends: np.ndarray) -> np.ndarray:
    """For each place in ``ends``, the latest earlier one after the same ``size`` words, or a far negative number.

    ``names`` numbers the sequences of ``span`` words by content, for each place the one that ends there;
    ``span <= size <= 2 * span``.
    """
    key = names[ends - size + span] * np.int64(len(names) + 1) + names[ends]
    order = np.argsort(key, kind="stable")
    found = np.full(len(ends), -(1 << 62))
    same = key[order[1:]] == key[order[:-1]]
    found[order[1:][same]] = ends[order[:-1][same]]
    return found


def _doubled(names: np.ndarray, span: int) -> np.ndarray:
    """Numbers for the sequences of ``2 * span`` words, from those of ``span`` words."""
    key = names[span:] * np.int64(len(names) + 1) + names[:-span]
    _, numbers = np.unique(key, return_inverse=True)
    return np.concatenate([np.zeros(span, np.int64), numbers])


def _matches(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(words looked up, places, lags)``: for each range of lags, the places whose word extends a diagonal.

    ``words`` numbers the words of several texts, and text ``i`` holds those from ``first[i]`` to ``first[i + 1]``.
    """
    names, span = words, 1
    lengths = np.diff(first)
    active = np.ones(len(lengths), bool)
    shortest = 1
    while True:
        longest = max(1, shortest * (LEAST_REPEATS - 1) // 2)
        active &= lengths >= max(LEAST_WORDS, LEAST_REPEATS * shortest)
        if not active.any():
            return
        size = 2 * longest
        while 2 * span <= size:
            names, span = _doubled(names, span), 2 * span
        text = np.repeat(np.flatnonzero(active), lengths[active])
        ends = np.flatnonzero(np.repeat(active, lengths))
        whole = ends - first[text] >= size - 1
        text, ends = text[whole], ends[whole]
        earlier = _latest_earlier(names, size, span, ends)
        recurs = earlier - first[text] >= size - 1
        lags = ends - earlier
        chosen = recurs & (lags >= shortest) & (lags <= longest)
        yield size, ends[chosen], lags[chosen]
        active &= np.bincount(text[recurs], minlength=len(lengths)) > longest
        shortest = longest + 1


def _runs(size: int, places: np.ndarray, lags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs that the matches of one range of lags form."""
    active: dict[int, tuple[int, int]] = {}

    def ended(lag: int) -> Iterator[tuple[int, int, int]]:
        begun, last = active.pop(lag)
        start = begun - size + 1 - lag
        if last + 1 - start >= max(LEAST_WORDS, LEAST_REPEATS * lag):
            yield start, last + 1 - start, lag

    for place, lag in zip(places.tolist(), lags.tolist(), strict=True):
        if lag in active and active[lag][1] == place - 1:
            active[lag] = active[lag][0], place
        else:
            if lag in active:
                yield from ended(lag)
            active[lag] = place, place
    for lag in list(active):
        yield from ended(lag)


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, in order of start and period."""
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    numbers: dict[bytes, int] = {}
    numbered = (numbers.setdefault(word, n) for n, word in zip(count(), (w for t in texts for w in t)))
    words = np.fromiter(numbered, np.int64, first[-1])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for match in _matches(words, first):
        for start, length, period in _runs(*match):
            text = int(np.searchsorted(first, start, side="right")) - 1
            found[text].append((start - int(first[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, joined by blanks."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` per row: where a text repeats itself, and the text with each run cut to its first period.

    Words are runs of anything but ASCII white space, numbered from 0, and compare exactly. A run ``(start, length,
    period)`` is a stretch whose words equal those ``period`` places earlier in it, with no smaller such period, at least
    ``LEAST_WORDS`` and ``LEAST_REPEATS`` periods long, that cannot be extended. ``collapsed`` joins the words that stay
    by blanks. Null, empty and blank texts have no runs and an empty ``collapsed``. Repeated rows each give a row, null
    ids are kept, other columns are ignored, and an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block: list[list[bytes]] = []
            row = size = 0
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                block.append((text.as_py() or b"").split())
                size += len(block[-1])
                if size >= BLOCK_WORDS or i == batch.num_rows - 1:
                    runs = runs_of(block)
                    collapsed = pa.array(map(_collapsed, block, runs), pa.binary()).cast(pa.string())
                    rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in of_text] for of_text in runs]
                    runs = pa.array(rows, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, len(block)), runs, collapsed], [id_column, "runs", "collapsed"]
                    )
                    block, row, size = [], i + 1, 0

    added = F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias("runs"), F.lit("").alias("collapsed")
    schema = docs.select(id_column, *added).schema
    return docs.select(F.col(id_column), F.col(text_column).alias("runs")).mapInArrow(scan, schema)
