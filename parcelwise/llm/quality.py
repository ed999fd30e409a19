"""Line-first text quality: bad lines are removed, and documents that lose too much of their text are rejected.

Everything here is column expressions; a document is judged on its own, so the job has no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which separates words: as characters to trim and as a pattern to split at.
SPACES = r" \u0009\u000A\u000B\u000C\u000D"
GAP = r"[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
MARKS = "|»›•·!"
#: A document is rejected if the lines left hold less than this share of its characters.
MIN_KEPT_SHARE = 0.7

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"
)

#: Phrases of site furniture. A line holding one is boilerplate if it is short.
BOILERPLATE = (
    "all rights reserved|cookie|privacy policy|terms of (use|service)|copyright (©|\\\\(c\\\\)|[0-9]{4})|javascript|"
    "subscribe to|sign (in|up)|log ?in|click here|read more|skip to (main )?content|powered by"
)

#: Rules on a line ``x.l`` that has a word; ``x.m`` holds its symbols and marks. One that holds removes the line.
LINE_RULES = {
    # Symbols or exclamation marks strewn over the words, or a scrap of a few letters that no punctuation ends.
    "punctuation": r"""12 * length(x.m) > length(x.l)
        OR (length(x.l) < 20 AND NOT x.l RLIKE '[.!?:;,…。！？"”»)\\]][\\x20\\x09-\\x0D]*$')""",
    # Menus and breadcrumbs: separators after every word or two.
    "navigation": """length(translate(x.m, '!#*$%&', '')) >= 3 AND 25 * length(translate(x.m, '!#*$%&', '')) >= length(x.l)""",
    "boilerplate": f"""length(x.l) <= 160 AND lower(x.l) RLIKE '{BOILERPLATE}'""",
}


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the measures and the verdict of each text; the text column itself stays as it is.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words inside three-word runs that occur twice or more), ``base_failed`` (fewer
    than 50 words, or more than half of them repeated), ``clean_text`` (the lines that pass every line rule),
    and ``kept``. Null, empty and blank texts have no words and fail. An existing column with the name
    of a measure is replaced. Repeated rows are judged alike, each on its own.
    """
    rules = " OR ".join(f"({rule})" for rule in LINE_RULES.values())
    # A run's place replaces the low bits of its hash, so that one sort of plain numbers brings equal runs together.
    counted = (
        docs.withColumn("_text", F.coalesce(F.col(text_column), F.lit("")))
        .withColumn("_trimmed", F.expr(f"btrim(_text, '{SPACES}')"))
        .withColumn("_words", F.expr(f"split(_trimmed, '{GAP}')"))
        .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"))
        .withColumn("n_words", F.expr("if(_trimmed = '', 0L, bigint(size(_words)))"))
        .withColumn("_low", F.expr("length(bin(n_words))"))
        .withColumn(
            "_runs",
            F.expr(
                """if(n_words < 3, array(), transform(sequence(0, int(n_words) - 3), i -> shiftleft(shiftright(
                   xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _low), _low) | i))"""
            ),
        )
        .withColumn("_sorted", F.sort_array("_runs"))
        .withColumn(
            "_repeats",
            F.expr(
                """sort_array(transform(filter(_sorted, (r, i) ->
                   coalesce(shiftright(r ^ get(_sorted, i - 1), _low) = 0, false)
                   OR coalesce(shiftright(r ^ get(_sorted, i + 1), _low) = 0, false)),
                   r -> r & (shiftleft(1L, _low) - 1)))"""
            ),
        )
        .withColumn(
            "clean_text",
            F.expr(
                f"""array_join(transform(filter(transform(_lines,
                    l -> struct(l, regexp_replace(l, '[^{SYMBOLS}{MARKS}]+', '') AS m)),
                    x -> NOT ({rules})), x -> x.l), '\n')"""
            ),
        )
    )
    measured = (
        counted.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.expr(f"length(regexp_replace(_text, '[^{SYMBOLS}]+', ''))").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn(
            "n_repeat_words",
            F.expr("aggregate(transform(_repeats, (p, i) -> least(3L, coalesce(get(_repeats, i + 1) - p, 3L))), 0L, (a, x) -> a + x)"),
        )
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("kept", F.expr(f"NOT base_failed AND length(clean_text) >= {MIN_KEPT_SHARE} * length(_trimmed)"))
    )
    # Unpacked from an array of one, the measures are computed before any filter on them; else the optimiser would
    # move such a filter down and repeat all expressions above within it.
    return measured.select(*[c for c in docs.columns if c not in MEASURES], F.inline(F.array(F.struct(*MEASURES))))


def clean_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass, with their bad lines removed; columns are those of ``docs``."""
    judged = measure(docs.select("*", F.struct("*").alias("_row")), text_column).filter("kept")
    return judged.select(
        *[(F.col("clean_text") if c == text_column else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns]
    )
