"""Remove passages that stand earlier in the corpus.

A passage is repeated when 20 consecutive words of it occur before, in a document with
a smaller key or earlier in the same one.  To compare all windows of 20 words without
shuffling them all, each window is assigned to the ten-word sequence in it with the
smallest hash.  Neighbouring windows mostly share that seed, and equal windows always
do.  So only one row for each run of windows is shuffled, with a hash of the whole run.
Of equal runs all but the first are repeated.  Where different runs share a seed, such as
around an edited word, the first of each kind are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm.words import SPACED, Words, mix, owners, slices, split_words, window_hashes

WINDOW_WORDS, SEED_WORDS = 20, 10


def _least_place(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive values, the place of the smallest one, the first of equals."""
    best, span = np.arange(len(values)), 1

    def pick(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.where(values[other] < values[one], other, one)

    while span * 2 <= width:
        best = pick(best[:-span], best[span:])
        span *= 2
    count = len(values) - width + 1
    return pick(best[:count], best[width - span: width - span + count])


def window_runs(words: Words) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a seed: text, first window, number of windows, seed, hash of the run."""
    hashes = words.hashes()
    windows = window_hashes(hashes, WINDOW_WORDS)
    if not len(windows):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = window_hashes(hashes, SEED_WORDS)
    seeds = _least_place(grams, WINDOW_WORDS - SEED_WORDS + 1)
    owner = owners(words.bounds)
    starts = np.flatnonzero(owner[: len(windows)] == owner[WINDOW_WORDS - 1:])  # windows within one text
    seeds, owner = seeds[starts], owner[starts]
    if not len(starts):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    begins = np.flatnonzero(np.append(True, (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])))
    each = mix(windows[starts] ^ mix((seeds - starts).astype(np.uint64)))
    run = mix(np.add.reduceat(each, begins) ^ grams[seeds[begins]])
    text = owner[begins]
    return text, starts[begins] - words.bounds[text], np.diff(np.append(begins, len(starts))), grams[seeds[begins]], run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs; of equal ones in a slice, all but the first are marked as repeated."""
    for batch in slices(batches):
        text, first, count, seed, run = window_runs(split_words(batch.column("text"), SPACED))
        keys = batch.column("key")
        rank = np.unique(keys.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        place = rank[text] * (first.max(initial=0) + 1) + first
        order = np.lexsort((place, run))
        begins = np.append(True, run[order][1:] != run[order][:-1])[: len(order)]
        earliest = place[order][begins][np.cumsum(begins) - 1]
        repeated = np.zeros(len(order), bool)
        repeated[order] = place[order] > earliest
        yield pa.record_batch({
            "seed": pa.array(seed.view(np.int64)), "run": pa.array(run.view(np.int64)), "key": keys.take(pa.array(text)),
            "first": pa.array(first.astype(np.int32)), "count": pa.array(count.astype(np.int32)), "repeated": pa.array(repeated)})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the wanted runs."""
    for batch in slices(batches):
        words = split_words(batch.column("text"), SPACED)
        windows = window_hashes(words.hashes(), WINDOW_WORDS)
        spans = batch.column("spans")
        text = owners(np.concatenate([[0], np.cumsum(spans.value_lengths().to_numpy())]))
        first, count = (spans.flatten().field(name).to_numpy() for name in ("first", "count"))
        run = owners(np.concatenate([[0], np.cumsum(count)]))
        start = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        at = words.bounds[text[run]] + start
        inside = at + WINDOW_WORDS <= words.bounds[text[run] + 1]  # another text may share the key
        yield pa.record_batch({"window": pa.array(windows[at[inside]].view(np.int64)),
                               "key": batch.column("key").take(pa.array(text[run][inside])),
                               "first": pa.array(start[inside].astype(np.int32))})


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that the windows in ``spans`` cover."""
    for batch in slices(batches):
        words = split_words(batch.column("text"), SPACED)
        spans = batch.column("spans").fill_null([])
        text = owners(np.concatenate([[0], np.cumsum(spans.value_lengths().to_numpy())]))
        first, count = (spans.flatten().field(name).to_numpy() for name in ("first", "count"))
        change = np.zeros(len(words.offsets) + 1, np.int64)
        begin, end = words.bounds[text] + first, words.bounds[text] + first + count + WINDOW_WORDS - 1
        np.add.at(change, np.minimum(begin, words.bounds[text + 1]), 1)
        np.add.at(change, np.minimum(end, words.bounds[text + 1]), -1)
        kept = np.cumsum(change)[: len(words.offsets) - 1] == 0
        sizes = np.diff(words.offsets)
        # Kept words, each followed by a space.
        ends = np.cumsum(np.where(kept, sizes + 1, 0))
        out = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
        letter = np.repeat(kept, sizes)
        shift = np.repeat(ends - sizes - 1 - words.offsets[:-1], sizes)
        out[(np.arange(len(words.letters)) + shift)[letter]] = words.letters[letter]
        bounds = np.concatenate([[0], ends])[words.bounds]
        data = out.tobytes()
        texts = [data[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        removed = np.concatenate([[0], np.cumsum(~kept)])[words.bounds]
        yield pa.record_batch({"key": batch.column("key"), "n_words": pa.array(np.diff(words.bounds)),
                               "n_removed": pa.array(np.diff(removed)), "kept": pa.array(texts, pa.string())})


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each text without its repeated passages: (key, n_words, n_removed, kept).

    ``kept`` has the remaining words, joined by single spaces.  Windows are judged on the
    texts as they are, not on what is left of them.  A null text has no words; texts
    of fewer than 20 words stay whole.  Equal rows don't count as earlier ones of
    each other.
    """
    spark = docs.sparkSession
    work = session.work_path(spark, "repeats")
    rows = docs.select(F.col(key).alias("key"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    # Runs known as repeated needn't meet the others of their seed.
    meeting = F.when(F.col("repeated"), F.xxhash64("key", "first")).otherwise(F.col("seed"))
    earlier = Window.partitionBy("meeting", "repeated", "run").orderBy("key", "first")
    together = Window.partitionBy("meeting")
    (rows.mapInArrow(_runs, f"seed long, run long, key {kind}, first int, count int, repeated boolean")
     .withColumn("meeting", meeting).repartition("meeting")
     .withColumn("later", F.rank().over(earlier) > 1)
     .withColumn("open", F.min("run").over(together) != F.max("run").over(together))
     .select("key", "first", "count", (F.col("repeated") | F.col("later")).alias("gone"), "open")
     .filter("gone or open").drop("open").write.partitionBy("gone").parquet(f"{work}/runs"))
    runs = spark.read.schema(f"key {kind}, first int, count int, gone boolean").parquet(f"{work}/runs")

    def spans(found: DataFrame) -> DataFrame:
        return found.groupBy("key").agg(F.collect_list(F.struct("first", "count")).alias("spans"))

    single = (rows.join(spans(runs.filter("not gone")), "key")
              .mapInArrow(_windows, f"window long, key {kind}, first int")
              .withColumn("later", F.rank().over(Window.partitionBy("window").orderBy("key", "first")) > 1)
              .filter("later").select("key", "first", F.lit(1).alias("count")))
    gone = spans(runs.filter("gone").select("key", "first", "count").unionByName(single))
    return (rows.join(gone, "key", "left")
            .mapInArrow(_clean, f"key {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))
