"""Language identification with high-dimensional profiles.

Every letter has a fixed random vector of plus and minus ones. A run of three letters is bound into one vector by
multiplying its letters' vectors, each rotated by its place in the run. Adding up the vectors of all runs of a text
bundles them into a profile; texts and languages are compared by the cosine of their profiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"
#: Characters handled at a time; it bounds a task's memory, apart from its longest text.
SLICE_CHARS = 1 << 17
_LAST = 0x110000


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(_LAST, np.uint32)
    for code in range(_LAST):
        if chr(code).isalpha():
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, run)`` for each run of three letters or word ends; a run packs its three code points.

    Anything between letters is one word end. Texts with a letter have at least one run.
    """
    # A NUL parts the texts, so those inside texts become blanks, which are no letters either.
    joined = "\0".join(f" {t} ".replace("\0", " ") if t else "" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.cumsum(codes == 0)
    letters = _letters()[codes]
    wanted = letters > 0
    wanted[1:] |= letters[:-1] > 0
    wanted[:-1] |= letters[1:] > 0
    letters, text = letters[wanted], text[wanted]
    gap = letters == 0
    again = np.zeros(len(gap), bool)
    again[1:] = gap[1:] & gap[:-1] & (text[1:] == text[:-1])
    letters, text = letters[~again].astype(np.uint64), text[~again]
    runs = (letters[:-2] << np.uint64(42)) | (letters[1:-1] << np.uint64(21)) | letters[2:]
    whole = text[:-2] == text[2:]
    return text[:-2][whole], runs[whole]


def _bound(runs: np.ndarray) -> np.ndarray:
    """One row per run: its letters' vectors, rotated by place, multiplied."""
    low = np.uint64((1 << 21) - 1)
    bound = np.ones((len(runs), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        codes, index = np.unique((runs >> np.uint64(shift)) & low, return_inverse=True)
        vectors = np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])
        bound *= vectors[index]
    return bound


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text; all zeros for null texts and texts without letters."""
    text, runs = _runs(texts)
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(runs):
        distinct, index = np.unique(runs, return_inverse=True)
        counts = np.bincount(text * len(distinct) + index, minlength=len(texts) * len(distinct))
        counts = counts.reshape(len(texts), -1).astype(np.float32)
        for start in range(0, len(distinct), 4096):
            result += counts[:, start : start + 4096] @ _bound(distinct[start : start + 4096]).astype(np.float32)
    return result


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Cuts a column into ``(first row, texts)`` of about ``SLICE_CHARS`` characters, 64 texts at most."""
    block: list[str | None] = []
    first = size = 0
    for row, text in enumerate(texts):
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= SLICE_CHARS or len(block) == 64:
            yield first, block
            block, first, size = [], row + 1, 0
    if block:
        yield first, block


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled``; rows without a language or text are left out.

    Profiles are sums, so tasks add up their own rows first and only ``DIMENSIONS`` numbers per language and task move.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for first, texts in _blocks(batch.column(0)):
                by_language: dict[str, list[str]] = {}
                for text, language in zip(texts, languages[first:], strict=False):
                    by_language.setdefault(language, []).append(text)
                for language, own in by_language.items():
                    sums[language] = sums.get(language, 0) + profiles([" ".join(own)])[0].astype(np.float64)
        for language, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
                ["language", "place", "value"],
            )

    rows = labelled.select(F.col(text_column), F.col(language_column)).dropna()
    summed = rows.mapInArrow(scan, "language string, place int, value double").groupBy("language", "place").agg(F.sum("value"))
    learned: dict[str, np.ndarray] = {}
    for language, place, value in summed.collect():
        learned.setdefault(language, np.zeros(DIMENSIONS))[place] = value
    return learned


def identify(
    docs: DataFrame, learned: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, lang_pred, score)`` per document: the most similar language and the cosine, 0 at least.

    Null texts and texts without letters are ``und`` with score 0, as is every text if no language was learned. Ties go
    to the language first in alphabetical order. Whole texts count; repeated rows each get a row.
    """
    names = sorted(learned)
    table = np.array([learned[n] / (np.linalg.norm(learned[n]) or 1) for n in names], np.float32)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _blocks(batch.column(1)):
                own = profiles(texts)
                norms = np.linalg.norm(own, axis=1)
                best, score = np.full(len(texts), -1), np.zeros(len(texts))
                if names:
                    cosines = (own @ table.T) / np.maximum(norms, 1)[:, None]
                    best = np.where(norms > 0, cosines.argmax(axis=1), -1)
                    score = np.where(norms > 0, cosines.max(axis=1).clip(0, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([names[b] if b >= 0 else UNKNOWN for b in best]), pa.array(score.astype(np.float64))],
                    ["id", "lang_pred", "score"],
                )

    scored = docs.select(F.col(id_column), F.col(text_column)).mapInArrow(scan, "id long, lang_pred string, score double")
    return scored.withColumnRenamed("id", id_column)
