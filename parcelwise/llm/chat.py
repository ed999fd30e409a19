"""Chat training texts from dialogues with any number of parties, once from each speaker's point of view.

For every participant the dialogue is rendered with that speaker as the assistant and all others as named users. Only
the assistant's words are to be learned; the spans to learn are given with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns per text that are new in it. A longer dialogue is split, so no dialogue has to fit in one row.
TURNS_PER_PART = 64
#: Turns from the end of the part before that a part shows first. They are not learned again.
SHOWN_AGAIN = 16
#: Speakers of this name set the scene: they are shown as they are and get no point of view of their own.
SYSTEM = "system"


def perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART, shown_again: int = SHOWN_AGAIN) -> DataFrame:
    """``(conv_id, part, speaker, text, learn, n_turns)`` from ``(conv_id, turn, role, text)``.

    ``learn`` lists the spans ``(start, end)`` of ``text``, in characters, that the speaker said, with their end marks.
    Turns are ordered by number, ties by role and text; exact repeats count once. A null text is empty, a null
    role is the speaker ``unknown``. A row without a conversation or turn number is a dialogue of its own. Turn marks
    inside texts are broken up by a space. Other columns are ignored.

    A dialogue of more than ``turns_per_part`` turns is split by position. Every speaker gets every part. A later part
    starts with what the system said before and the last ``shown_again`` turns of the part before; each turn is
    learned once. ``n_turns`` counts all turns shown. A dialogue where only the system speaks gives no row.
    """
    if not 0 <= shown_again <= turns_per_part:
        raise ValueError("shown_again must be from 0 to turns_per_part")
    loose = F.col("conv_id").isNull() | F.col("turn").isNull()
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |").alias("said"),
    ).distinct()
    said = said.withColumns(
        {
            "own": F.when(loose, F.xxhash64("conv_id", "turn", "role", "said")),
            "block": F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)),
        }
    )
    dialogue = ["conv_id", "own"]

    def same(left: str, right: str) -> Column:
        return F.expr(" AND ".join(f"{left}.{c} <=> {right}.{c}" for c in dialogue))

    # Positions: turns are counted per block of turn numbers first, so that no task has to order a long dialogue.
    before = Window.partitionBy(*dialogue).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = said.groupBy(*dialogue, "block").count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = Window.partitionBy(*dialogue, "block").orderBy("turn", "role", "said")
    placed = (
        said.withColumn("nth", F.row_number().over(within) - 1).alias("s")
        .join(blocks.alias("b"), same("s", "b") & F.expr("s.block = b.block"))
        .select("s.conv_id", "s.own", "turn", "role", "said", (F.col("start") + F.col("nth")).alias("at"))
        .withColumn("part", F.floor(F.col("at") / turns_per_part))
    )
    again = F.col("at") % turns_per_part >= turns_per_part - shown_again
    shown = placed.withColumn("part", F.explode(F.when(again, F.array("part", F.col("part") + 1)).otherwise(F.array("part"))))
    turn = F.struct("at", "role", "said", (F.floor(F.col("at") / turns_per_part) == F.col("part")).alias("new"))
    grouped = (
        shown.groupBy(*dialogue, "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .filter("exists(turns, t -> t.new)")
    )
    scene = F.struct("at", "role", "said", F.lit(False).alias("new"))
    people = placed.groupBy(*dialogue).agg(
        F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"),
        F.sort_array(F.collect_list(F.when(F.col("role") == SYSTEM, scene))).alias("scene"),
    )
    parts = (
        grouped.alias("g").join(people.alias("p"), same("g", "p"))
        .select("g.conv_id", "part", F.expr("concat(filter(scene, t -> t.at < turns[0].at), turns)").alias("turns"), "speakers")
        .withColumn("speaker", F.explode("speakers"))
    )
    pieces = F.expr(
        f"""transform(turns, t -> struct(
            CASE WHEN t.role = speaker THEN '<|im_start|>assistant\\n' WHEN t.role = '{SYSTEM}' THEN '<|im_start|>system\\n'
                 ELSE concat('<|im_start|>user name=', t.role, '\\n') END AS head,
            concat(t.said, '<|im_end|>') AS body,
            t.new AND t.role = speaker AS learn))"""
    )
    spans = F.expr(
        """aggregate(pieces, struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans), (a, p) -> struct(
            a.at + length(p.head) + length(p.body) + 1 AS at,
            if(p.learn, array_append(a.spans, struct(a.at + length(p.head) AS start,
               a.at + length(p.head) + length(p.body) AS end)), a.spans) AS spans), a -> a.spans)"""
    )
    return parts.withColumn("pieces", pieces).select(
        "conv_id",
        "part",
        "speaker",
        F.expr("array_join(transform(pieces, p -> concat(p.head, p.body, '\\n')), '')").alias("text"),
        spans.alias("learn"),
        F.size("turns").alias("n_turns"),
    )
