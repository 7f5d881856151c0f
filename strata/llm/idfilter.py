"""Tell most ids outside a set from those inside before any text is shuffled.

The set is hashed onto a bitmap of fixed size, so what reaches the driver and the tasks has the same bound
for any number of ids. An id in the set always hits; others hit only by chance, and a join decides those.
A set too large for the bitmap only makes more rows take the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def slot(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids.cast("long")), F.lit(BITS))


def bitmap(ids: DataFrame) -> Broadcast[np.ndarray]:
    """The slots of the ids in the only column of ``ids``, 32 to a number."""
    return marked(ids.select(slot(ids[0]).alias("slot")))


def marked(slots: DataFrame) -> Broadcast[np.ndarray]:
    """A bitmap of the slots in the column ``slot``."""
    words = slots.groupBy(F.shiftright("slot", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toArrow()
    filled = np.zeros(BITS // 32, dtype=np.uint32)
    filled[words.column("at").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return slots.sparkSession.sparkContext.broadcast(filled)


def hits(filled: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (filled[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in the only column of ``ids``; a NULL id stays."""
    shared = bitmap(ids)

    @F.pandas_udf("boolean")
    def may_be_in(slots: pd.Series) -> pd.Series:
        return pd.Series(hits(shared.value, slots.to_numpy()))

    hit = may_be_in(slot(docs["doc_id"]))
    unsure, ids = docs.where(hit), ids.toDF("__id")
    return docs.where(~hit).unionAll(unsure.join(ids, unsure["doc_id"] == ids["__id"], "left_anti"))
