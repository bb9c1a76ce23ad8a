"""Cut a corpus into shards of near equal size without parting equal texts.

Texts are put in the order of a hash, which gives an ordered list of atomic
groups: equal texts always share one.  The list has at most ``GROUPS`` entries
at any corpus size, so the driver can search it: a binary search finds the
smallest capacity for which a greedy pass needs no more than the wanted number
of shards, and the list is then cut under that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.numbering import total_before

#: Atomic groups, and so the rows that reach the driver, at most.
GROUPS = 1 << 16
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def row_size(text: Column) -> Column:
    """Bytes that a document takes in a shard; a null text takes none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """Where a shard from ``start`` on ends when it is filled up to ``capacity``."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all groups."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        capacity, start = (low + high) // 2, 0
        for _ in range(shards):
            start = _reach(ends, start, capacity)
        low, high = (low, capacity) if start == len(sizes) else (capacity + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group: contiguous runs, none above the smallest feasible capacity.

    Filling each shard to the brim would leave the last ones empty when one huge
    group sets the capacity.  So a shard ends near an even share of what is
    left, as far as the capacity lets the others take the rest.
    """
    if not len(sizes):
        return np.empty(0, np.int64)
    capacity, ends = smallest_capacity(sizes, shards), np.cumsum(sizes)
    least = [len(sizes)]  # where each shard must end at the earliest, from the last one back
    for _ in range(shards - 1):
        floor = ends[least[-1] - 1] - capacity if least[-1] else 0
        least.append(int(np.searchsorted(ends, floor, side="left")) + 1 if floor > 0 else 0)
    out, start = np.empty(len(sizes), np.int64), 0
    for shard, earliest in enumerate(reversed(least)):
        before = ends[start - 1] if start else 0
        share = before + (ends[-1] - before) / (shards - shard)
        end = int(np.searchsorted(ends, share, side="left"))  # the group that holds the even share
        if end < len(sizes) and ends[end] - share <= share - (ends[end - 1] if end else 0):
            end += 1
        end = min(max(end, earliest, start), _reach(ends, start, capacity))
        out[start:end] = shard
        start = end
    return out


def assign_shards(docs: DataFrame, shards: int = 40, text: str = "text") -> DataFrame:
    """Add ``shard``, from 0 on, to every row; a column of that name is replaced.

    Equal texts share a shard, null texts too.  Only group sizes reach the
    driver, and the table sent back is bounded by ``GROUPS``, so the texts are not
    shuffled.  An empty table stays empty.
    """
    spark, group = docs.sparkSession, "__shard_group"
    keyed = docs.drop("shard").withColumn(group, F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int"))
    sizes = keyed.groupBy(group).agg(F.sum(row_size(F.col(text))).alias("size")).toPandas().sort_values(group)
    chosen = cut(sizes["size"].to_numpy(np.int64), shards)
    table = spark.createDataFrame(
        list(zip(sizes[group].tolist(), chosen.tolist(), strict=True)), f"{group} int, shard int")
    return keyed.join(F.broadcast(table), group).drop(group)


def number_slots(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``: each shard's rows are numbered from 0 without gaps."""
    return total_before(rows.drop("slot"), "shard", F.lit(1).cast("long"), F.col(key), "slot")
