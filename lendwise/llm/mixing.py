"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks.  The mix is a
row of slots, dealt over output shards.  Each shard draws how many slots every
source gets from a multinomial distribution, given that the draws of all shards
add up to the sources' targets; a source's n-th slot is mapped to one of its
blocks by a pseudorandom permutation, and the drawn blocks are joined with the
documents that they cover.  No block comes again before all others of its source
have been used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm.numbering import total_before
from lendwise.llm.words import mix as scramble

#: Words of a block.
BLOCK_WORDS = 128
#: Slots of an output shard, or a little more.
SHARD_SLOTS = 4096
#: Shards that draw from the same part of the slots, one after the other.
GROUP_SHARDS = 16
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives its words this many times at most.
MOST_REPEATS = 3


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; what passes ``most`` times a size goes to the others."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index below its ``size`` to another one, by a permutation that ``key`` selects.

    A four-step Feistel network permutes the next even power of two; values
    beyond ``size`` are sent through it again until they fall below.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    with np.errstate(over="ignore"):
        while len(todo):
            x, h, m, k = out[todo], half[todo], mask[todo], key[todo].astype(np.uint64)
            left, right = x >> h, x & m
            for step in range(1, 5):
                left, right = right, left ^ (scramble(right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step)) & m)
            out[todo] = (left << h) | right
            todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _fill(groups: Iterator[pd.DataFrame], quota: np.ndarray, blocks: np.ndarray, parts: int, shards: int,
          seed: int) -> Iterator[pd.DataFrame]:
    """One row for each slot: its shard, source and block.

    A group of shards has an even part of every source's slots.  Each shard draws
    its slots from those that the group still has, so the counts of the shards are
    multinomial draws that add up to the quotas.
    """
    for batch in groups:
        for group in batch["id"]:
            rng = np.random.default_rng([seed, group])
            start, end = quota * group // parts, quota * (group + 1) // parts
            for shard in range(shards):
                left = end - start
                counts = rng.multivariate_hypergeometric(left, -(-left.sum() // (shards - shard)), method="marginals")
                owner = np.repeat(np.arange(len(quota)), counts)
                index = np.arange(len(owner)) + (start - np.cumsum(counts) + counts)[owner]
                start, size = start + counts, blocks[owner]
                yield pd.DataFrame({
                    "shard": group * shards + shard, "source_no": owner,
                    "block": permute(index % size, size, seed + owner * 64 + index // size)})


def draw_blocks(spark: SparkSession, words: Sequence[int], wanted: Sequence[float], seed: int = 1) -> DataFrame:
    """The slots of the mix (shard, source_no, block), given each source's words and target."""
    words, wanted = np.array(words, np.int64), np.array(wanted, np.float64)
    blocks = -(-words // BLOCK_WORDS)
    quota = np.minimum(np.rint(wanted * blocks / np.maximum(words, 1)).astype(np.int64), MOST_REPEATS * blocks)
    shards = -(-int(quota.sum()) // SHARD_SLOTS)
    parts = -(-shards // GROUP_SHARDS)
    each = -(-shards // max(parts, 1))
    return spark.range(parts).mapInPandas(
        lambda it: _fill(it, quota, blocks, parts, each, seed), "shard long, source_no long, block long")


def mix_sources(docs: DataFrame, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """How often the mix takes the words of each document.

    Returns one row for each row of ``docs``: key, source, size (its words; a null
    text has none), source_size, target (words wanted of its source) and taken (its
    words in the mix, repeats counted).  A null source is a source of its own and
    comes last.  The result depends only on keys, sizes, sources and ``seed``.
    """
    spark = docs.sparkSession
    path = session.work_path(spark, "mix-sizes")
    count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    docs.select(key, "source", F.coalesce(count, F.lit(0)).cast("long").alias("size")).write.parquet(path)
    rows = spark.read.parquet(path)
    sources = sorted(((r.source, r.size) for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                     key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [size for _, size in sources]
    wanted = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))])
    about = spark.createDataFrame(
        [(i, name, size, want) for i, ((name, size), want) in enumerate(zip(sources, wanted, strict=True))],
        "source_no long, __source string, source_size long, target double")
    known = rows.join(about, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    placed = total_before(known, "source_no", F.col("size"), F.col(key), "start")
    # As many rows as there are blocks, though made from a few: too many to be broadcast.
    times = (draw_blocks(spark, sizes, wanted, seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
             .hint("merge"))
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    covered = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
               - F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS))
    columns = [key, "source", "size", "source_size", "target"]
    taken = (placed.filter("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
             .join(times, ["source_no", "block"], "left")
             .groupBy(*columns, "start")
             .agg(F.sum(covered * F.coalesce("times", F.lit(0))).cast("long").alias("taken")).drop("start"))
    return taken.unionByName(known.filter("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))


def repeat_documents(docs: DataFrame, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """The mix as whole documents: each row comes as often as its words were taken, on average.

    A document whose words were taken 1.4 times comes once or twice, by a hash of
    its key.  Documents without words are left out.  Columns stay as they are.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 20)) / (1 << 20)
    copies = (mix_sources(docs, key, seed).filter("taken > 0")
              .groupBy(key).agg((F.sum("taken") / F.sum("size")).alias("__rate"))
              .select(key, F.floor(F.col("__rate") + chance).cast("int").alias("__copies")).filter("__copies > 0"))
    return (docs.join(copies, key)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))
