"""Membership filters of a fixed size, broadcast to tasks that can then skip most rows a later join would drop.

A filter never misses a member. Once it holds more values than bits it lets most rows pass, which costs time but
changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 22


def build(values: DataFrame) -> Broadcast:
    """The filter of a table's one column of longs. At most ``FILTER_BITS / 32`` short rows reach the driver."""
    place = F.col(values.columns[0]).bitwiseAND(FILTER_BITS - 1)
    words = (
        values.select(place.alias("p"))
        .groupBy(F.shiftright("p", 5).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(p & 31)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return values.sparkSession.sparkContext.broadcast(table)


def contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``values`` may be members."""
    place = (values.view(np.uint64) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (table[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1) == 1
