"""Consistent placement of rows on shards by a lookup table that the shards fill in turns.

The table has a prime number of slots. Every shard has its own order of preference over all slots; the shards take
turns, each claiming the first slot on its list that is still free, until the table is full. Shares then differ by one
slot at most, and when a shard is added or removed, few other slots change hands. A row is placed by hashing its key
to a slot, whatever the number of shards, so placement needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table, a prime. Shares are even to within ``shards / TABLE_SLOTS``; the table is this long at any data size.
TABLE_SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot the number of the shard that claims it; ``slots`` must be prime, and shard names distinct."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if slots < 3 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} is no odd prime, so a shard's steps would miss slots")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append([int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1])
    table = [-1] * slots
    for turn in range(slots):
        preference = steps[turn % len(shards)]
        while table[preference[0]] >= 0:
            preference[0] = (preference[0] + preference[1]) % slots
        table[preference[0]] = turn % len(shards)
    return table


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``(slot, shard)``: the filled table with shard names."""
    return spark.sql(
        "SELECT pos AS slot, element_at(split(:names, '\\n'), int(col) + 1) AS shard FROM (SELECT posexplode(split(:table, ',')))",
        args={"names": "\n".join(shards), "table": ",".join(map(str, fill_table(shards, slots)))},
    )


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, which depend on the value of ``key`` and the shard names only.

    Equal keys share a shard, null keys too. Existing columns named ``slot`` or ``shard`` are replaced. The broadcast
    table has ``slots`` short rows, however large ``rows`` is.
    """
    table = lookup_table(rows.sparkSession, shards, slots)
    placed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")
