"""Identify languages by how briefly each one's model would encode a text.

Every language has a byte model by partial matching: a tree of contexts of up to
two bytes.  A byte that was never seen in a context costs an escape, whose
probability grows with the number of different bytes seen there, and is then
looked up in the next shorter context, down to a uniform one.  The counts are
frozen after learning, so each (context, byte) has a fixed exact code length and
a text's code length is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.words import slices, text_bytes

_SPACE = 0x20


class Model(NamedTuple):
    languages: list[str]
    rows: np.ndarray  #: row of ``bits`` for each pair of preceding bytes
    bits: np.ndarray  #: code length by row, byte and language


def contexts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The two bytes before each byte, as one number; a text follows two spaces."""
    one, two = np.empty_like(data), np.empty_like(data)
    one[1:], two[2:] = data[:-1], data[:-2]
    starts = bounds[:-1]
    one[starts[starts < len(data)]] = _SPACE
    two[starts[starts < len(data)]] = _SPACE
    two[starts[starts + 1 < len(data)] + 1] = _SPACE
    return (two.astype(np.uint32) << 8) | one


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each three bytes occur in each language of a partition."""
    found: dict[str, list] = {}
    for batch in slices(batches):
        languages = batch.column("lang").to_numpy(zero_copy_only=False)
        for language in set(languages):
            data, bounds = text_bytes(batch.column("text").filter(pa.array(languages == language)))
            if not len(data):
                continue
            parts = found.setdefault(language, [])
            parts.append(np.unique((contexts(data, bounds) << 8) | data, return_counts=True))
            if len(parts) > 8:
                parts[:] = [_merge(parts)]
    for language, parts in found.items():
        grams, counts = _merge(parts)
        yield pa.record_batch({"lang": pa.array([language] * len(grams)), "gram": pa.array(grams.astype(np.int64)),
                               "n": pa.array(counts)})


def _bits(grams: np.ndarray, counts: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Code lengths of one language for the contexts ``seen``, then for all single bytes."""

    def blend(table: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total, kinds = table.sum(-1, keepdims=True), (table > 0).sum(-1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        return np.where(table > 0, table / np.maximum(total + kinds, 1), escape * shorter)

    single = np.bincount(grams & 0xFFFF, counts, 1 << 16).reshape(256, 256)
    none = blend(single.sum(0), np.full(256, 1 / 256))
    one = blend(single, none)
    double = np.zeros((len(seen), 256))
    double[np.searchsorted(seen, grams >> 8), grams & 0xFF] = counts
    return -np.log2(np.concatenate([blend(double, one[seen & 0xFF]), one]))


def learn(docs: DataFrame) -> Model:
    """Count byte contexts over all rows with a text and a ``lang``.

    The driver gets one row for each language and three bytes that occur: at most
    2**24 for a language, and some ten thousand in practice, whatever the corpus.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", F.lower("text").alias("text"))
    counts = (known.mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    seen = np.unique(counts["gram"].to_numpy(np.int64) >> 8)
    rows = len(seen) + (np.arange(1 << 16) & 0xFF)  # an unseen pair has the row of its last byte
    rows[seen] = np.arange(len(seen))
    languages = sorted(counts["lang"].unique())
    bits = np.zeros((len(seen) + 256, 256, len(languages)), np.float32)
    for i, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        bits[:, :, i] = _bits(own["gram"].to_numpy(np.int64), own["n"].to_numpy(np.float64), seen)
    return Model(languages, rows.astype(np.int32), bits)


def code_lengths(texts: pa.Array, model: Model) -> np.ndarray:
    """Bits that each language's model needs for each text."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(texts), len(model.languages)))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        place = model.rows[contexts(data, bounds)].astype(np.int64) * 256 + data
        table = model.bits.reshape(-1, len(model.languages))
        out[full] = np.add.reduceat(table[place], bounds[full], axis=0, dtype=np.float64)
    return out


def identify(docs: DataFrame, model: Model, *keep: str | Column) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns ``keep`` of each row.

    The language with the shortest code wins, on a tie the first by name; the score
    is its probability if all languages are equally likely beforehand.  A text that
    is null or holds no letter, or a model without languages, gives ``und`` and 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*keep, F.when(letters, F.lower("text")).alias("__text"))
    kept = [f for f in rows.schema.fields if f.name != "__text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, "und"], object)
        for batch in slices(batches, "__text"):
            sure = np.zeros(batch.num_rows)
            best = np.full(batch.num_rows, len(known.languages))
            some = batch.column("__text").is_valid().to_numpy(zero_copy_only=False)
            if known.languages and some.any():
                bits = code_lengths(batch.column("__text").filter(pa.array(some)), known)
                best[some] = bits.argmin(1)
                sure[some] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pa.record_batch([*(batch.column(f.name) for f in kept), pa.array(names[best], pa.string()),
                                   pa.array(sure)], [*(f.name for f in kept), "lang_pred", "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(score, f"{columns}, lang_pred string, score double")
