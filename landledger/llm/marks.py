"""A small broadcast filter for keys that another table holds.

It keeps one flag for each hashed key, so its size never grows. Keys may pass
wrongly, more of them as the other table grows, but none is lost: what passes must
still be joined."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 22


def slot(key: Column) -> Column:
    """The flag of a key."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def flags_of(keys: DataFrame, name: str) -> Broadcast:
    """One bit for each slot, set where `keys` has a key in the column `name`."""
    found = keys.select(slot(F.col(name)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    flags = np.zeros(SLOTS, bool)
    flags[found] = True
    return keys.sparkSession.sparkContext.broadcast(np.packbits(flags))


def flagged(flags: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which slots are set."""
    return (flags[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)
