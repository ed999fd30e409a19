"""Removal of passages that repeat across a corpus, found by overlapping windows of three lines or sentences."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_UNITS = 3
#: A line of more characters is a passage by itself: windows see its sentences, or its thirds if it has fewer than three.
LONG_LINE_CHARS = 200
#: Lines are compared without white space at their ends; lines without a word stay and are in no window.
_LINES = r"transform(split(_text, '\\n'), l -> btrim(l, ' \u0009\u000B\u000C\u000D'))"
#: The units of each line, in an array per line.
_UNITS = rf"""transform({_LINES}, l -> CASE
    WHEN l = '' THEN CAST(array() AS array<string>)
    WHEN length(l) <= {LONG_LINE_CHARS} THEN array(l)
    WHEN l RLIKE '(?s)[.!?]\\s+\\S.*?[.!?]\\s' THEN split(l, '\\s(?<=[.!?]\\s)')
    ELSE array(left(l, length(l) div 3), substr(l, length(l) div 3 + 1, length(l) div 3), substr(l, length(l) div 3 * 2 + 1)) END)"""


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType())]))
def _without_covered_lines(texts: pd.Series, sizes: pd.Series, covered: pd.Series) -> pd.DataFrame:
    """Each text without the lines whose units are all covered; null texts have nothing to remove."""
    rests, removed = [], []
    for text, units, places in zip(texts, sizes, covered, strict=True):
        if text is None:
            rests.append(None)
            removed.append(0)
            continue
        ends = np.concatenate([[0], np.cumsum(units)])
        is_covered = np.zeros(ends[-1], np.int64)
        is_covered[places[places < ends[-1]]] = 1
        hits = np.concatenate([[0], np.cumsum(is_covered)])[ends]
        dropped = (np.diff(hits) == units) & (units > 0)
        rests.append("\n".join(compress(text.split("\n"), (~dropped).tolist())))
        removed.append(int(dropped.sum()))
    return pd.DataFrame({"text": rests, "removed": removed})


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines of repeated passages, plus ``n_lines`` and ``n_removed``.

    A text is read as units: its lines, and the sentences of its long lines. Every run of ``WINDOW_UNITS`` consecutive
    units that occurs more than once in the corpus keeps its first occurrence, by document id and place in the text; the
    lines that later occurrences cover from end to end are removed. A text with fewer units is one run as a whole, so
    later copies of it are emptied. Null and empty texts stay as they are. Rows that repeat both id and text are one
    occurrence and stay alike; documents with a null id come last in the order. Existing columns named ``n_lines`` or
    ``n_removed`` are replaced.
    """
    named = docs.withColumns(
        {"_text": F.coalesce(F.col(text_column), F.lit("")), "_id": F.coalesce(F.col(id_column), F.lit(2**63 - 1))}
    ).withColumn("_hash", F.xxhash64("_text"))
    # Each unit is hashed once; places after the end of a short text are null, which hashes pass over.
    window = ", ".join(f"get(_units, i + {k})" for k in range(WINDOW_UNITS))
    runs = (
        named.filter(F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
        .select("_id", "_hash", F.expr(f"transform(flatten({_UNITS}), u -> struct(xxhash64(u), hash(u)))").alias("_units"))
        .select(
            "_id",
            "_hash",
            F.posexplode(
                F.expr(
                    f"""transform(sequence(0, greatest(size(_units) - {WINDOW_UNITS}, 0)), i ->
                        struct(xxhash64({window}) AS a, hash({window}) AS b))"""
                )
            ).alias("_at", "_run"),
        )
        .select("_id", "_hash", "_at", "_run.a", "_run.b")
    )
    place = F.struct("_id", "_hash", "_at")
    repeated = (
        runs.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first <> last").drop("last")
    )
    covered = (
        runs.join(repeated, ["a", "b"]).filter(place != F.col("first"))
        .groupBy("_id", "_hash").agg(F.collect_set("_at").alias("_starts"))
        .withColumn("_covered", F.expr(f"array_sort(array_distinct(flatten(transform(_starts, s -> sequence(s, s + {WINDOW_UNITS - 1})))))"))
        .drop("_starts")
    )
    sizes = F.expr(f"transform({_UNITS}, u -> size(u))")
    joined = (
        named.drop("n_lines", "n_removed").join(covered, ["_id", "_hash"], "left")
        .withColumn("_rest", _without_covered_lines(*[F.when(F.col("_covered").isNotNull(), c) for c in (F.col("_text"), sizes, F.col("_covered"))]))
        .withColumns(
            {
                text_column: F.when(F.col("_covered").isNull(), F.col(text_column)).otherwise(F.col("_rest.text")),
                "n_lines": F.size(F.expr(f"filter({_LINES}, l -> l <> '')")),
                "n_removed": F.coalesce("_rest.removed", F.lit(0)),
            }
        )
    )
    return joined.select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
