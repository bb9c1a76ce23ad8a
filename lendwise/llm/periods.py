"""Find stretches of text that repeat with a period, and cut each down to its first period.

Two equal words that stand ``lag`` places apart lie on one diagonal.  Each word
lengthens the matches that its earlier occurrences have on their diagonals, and a
match that ends long enough is a run.  Only diagonals that can hold a run are kept:
the match of a run is at least as long as its lag, so from a lag of 12 words on, an
earlier occurrence counts only with the words around it, as many as half the lag at
least.  Inside a run with a shorter period, the multiples of that period lead to the
same run, so they are left out.  All texts of a slice are handled together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.words import SPACED, Words, mix, owners, slices, split_words, window_hashes

#: Words of the shortest run; a run also has two periods at least.
SHORTEST = 12
RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def _ended(at: np.ndarray, lag: np.ndarray, span: int) -> np.ndarray:
    """Runs (start, length, period) among matches of ``span`` words that begin at ``at``, ``lag`` after their copy."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    begins = np.flatnonzero(np.append(True, (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1))[: len(at)])
    lag, first = lag[begins], at[begins]
    matched = np.diff(np.append(begins, len(at))) + span - 1
    enough = matched >= np.maximum(SHORTEST - lag, lag)
    return np.stack([first - lag, matched + lag, lag])[:, enough]


def _earlier(gram: np.ndarray, at: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal grams ``span`` to twice as many words apart: where the later one begins, and the lag.

    The grams are sorted, then their places.  Of a row of occurrences at equal distance,
    which is a run of that period, only neighbours are paired.
    """
    number = np.arange(len(at))
    begins = np.append(True, gram[1:] != gram[:-1])
    least = np.maximum.accumulate(np.where(begins, number, 0))
    gap = np.where(begins, -1, np.diff(at, prepend=0))
    row = np.maximum.accumulate(np.where(begins, number, np.where(gap != np.roll(gap, 1), number - 1, 0)))
    later, partner, found = number, number - 1, []
    while True:
        near = partner >= least[later]
        near[near] = at[later[near]] - at[partner[near]] < 2 * span
        later, partner = later[near], partner[near]
        if not len(later):
            break
        lag = at[later] - at[partner]
        found.append((at[later][lag >= span], lag[lag >= span]))
        partner = np.minimum(partner, row[later]) - 1
    none = np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found] or [none]), np.concatenate([x for _, x in found] or [none])


def periodic_runs(words: Words) -> np.ndarray:
    """All runs of the texts, by start and period, as columns start, length and period; starts count all words.

    A run has the smallest period that it can have, and no neighbouring word extends it.
    """
    hashes, text = words.hashes(), owners(words.bounds)
    runs = []
    for lag in range(1, SHORTEST):
        same = (hashes[lag:] == hashes[:-lag]) & (text[lag:] == text[:-lag])
        at = np.flatnonzero(same) + lag
        runs.append(_ended(at, np.full(len(at), lag), 1))
    span, grams = SHORTEST, window_hashes(hashes, SHORTEST)
    at = np.arange(len(grams))
    while len(at):
        at = at[text[at] == text[at + span - 1]]
        gram = mix(grams[at] ^ mix(text[at].astype(np.uint64)))
        order = np.argsort(gram, kind="stable")
        gram, at = gram[order], at[order]
        same = gram[1:] == gram[:-1]
        again = (np.append(False, same) | np.append(same, False))[: len(at)]
        gram, at = gram[again], at[again]
        if len(at):
            runs.append(_ended(*_earlier(gram, at, span), span))
        # A gram of twice the length can only be repeated where its first half is.
        grams = mix(grams[:-span] ^ mix(grams[span:] + np.uint64(span)))
        span *= 2
        at = np.sort(at)
        at = at[at < len(grams)]
    start, length, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    return np.stack([start, length, period])[:, np.lexsort((period, start))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), SPACED)
        start, length, period = periodic_runs(words)
        covered = np.zeros(len(words.offsets), np.int64)
        np.add.at(covered, start + period, 1)
        np.add.at(covered, start + length, -1)
        kept = np.cumsum(covered)[:-1] == 0
        left = words.strings().filter(pa.array(kept)).cast(pa.string())
        ends = np.concatenate([[0], np.cumsum(kept)])[words.bounds].astype(np.int32)
        bounds = np.searchsorted(start, words.bounds)
        first = words.bounds[np.searchsorted(words.bounds, start, side="right") - 1]
        columns = [pa.array(x) for x in (start - first, length, period)]
        yield pa.record_batch({
            "key": batch.column("key"), "n_words": pa.array(np.diff(words.bounds)),
            "runs": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.StructArray.from_arrays(columns, fields=list(RUN))),
            "collapsed": pc.binary_join(pa.ListArray.from_arrays(ends, left), " ")})


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without periodic repetition: (key, n_words, runs, collapsed).

    ``runs`` lists every stretch of 12 words or more in which a shortest period repeats at
    least twice, as (start, length, period) in words from 0, by start and period.
    ``collapsed`` has the words that no run holds after its first period, joined by single
    spaces.  Words stand between white space.  Null and empty texts have no words and no
    runs; equal rows give equal results, and other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        _collapse, f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    ).withColumnRenamed("key", key)
