"""Find passages of benchmark items in a corpus with a positional inverted index.

The index is a table of segments.  A segment holds a few megabytes of documents:
its distinct terms, and for each term the positions where it stands.  Building
needs no shuffle, and the stored index answers any number of test sets.  A phrase
is looked up in every segment on its own: the position lists of its terms are
shifted by each term's place in the phrase and intersected, rarest term first, so
most phrases end after one or two short lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm.words import ALPHANUMERIC, slices, split_words

#: Words of a phrase; a shorter item is one phrase.
PHRASE_WORDS = 13
#: Index data that is written or read at once.  A row holds megabytes, so the usual sizes, and the
#: usual check of them after a hundred rows, would fill the memory of a task.
SMALL_GROUPS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
#: Words of test items that are sent to the executors at once.
BLOCK_WORDS = 1_000_000


class Phrases(NamedTuple):
    """A block of test items as phrases."""

    items: np.ndarray  #: the item of each phrase
    starts: np.ndarray  #: where the phrase begins in ``places``
    lengths: np.ndarray
    terms: np.ndarray  #: the distinct terms, sorted
    places: np.ndarray  #: the items' words, as places in ``terms``


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        order = np.argsort(hashes, kind="stable")
        terms, first = np.unique(hashes[order], return_index=True)
        numbers = {
            "terms": terms.astype("<u8"),
            "ends": np.append(first[1:], len(order))[: len(terms)].astype("<i4"),
            "positions": order.astype("<i4"),
        }
        lists = {"sizes": pa.array(np.diff(words.bounds).astype(np.int32)), "keys": batch.column("key")}
        yield pa.record_batch(
            [pa.array([uuid.uuid4().int >> 65], pa.int64())]
            + [pa.array([x.tobytes()], pa.binary()) for x in numbers.values()]
            + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists.values()],
            ["segment", *numbers, *lists])


def build_index(docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Store the positions of all words of all texts at ``path``; a null text has no words.

    Terms are kept as 64-bit hashes; a phrase of several words only matches when all
    of them do.  Terms, ends and positions are stored as bytes (little-endian, 8, 4 and 4
    a number), which take the least memory on their way from and to the workers.
    """
    rows = docs.select(F.col(key).alias("key"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    rows.mapInArrow(_segments, "segment long, terms binary, ends binary, positions binary, "
                               f"sizes array<int>, keys array<{kind}>").write.options(**SMALL_GROUPS).parquet(path)
    return docs.sparkSession.read.parquet(path)


def _phrases(items: list, texts: list[str]) -> Phrases:
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    terms, places = np.unique(words.hashes(), return_inverse=True)
    owner, starts, lengths = [], [], []
    for i, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        length = min(PHRASE_WORDS, end - begin)
        if length:
            starts.append(np.arange(begin, end - length + 1))
            owner.append(np.full(len(starts[-1]), i))
            lengths.append(np.full(len(starts[-1]), length))
    none = [np.empty(0, np.int64)]
    return Phrases(np.array(items, object)[np.concatenate(owner or none)], np.concatenate(starts or none),
                   np.concatenate(lengths or none), terms, places)


def phrase_blocks(benchmark: DataFrame, item: str = "item_id") -> Iterator[Phrases]:
    """The items in blocks of bounded size; items without words are left out."""
    items, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), "text").filter("text is not null").toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 4
        if size > BLOCK_WORDS:
            yield _phrases(items, texts)
            items, texts, size = [], [], 0
    if texts:
        yield _phrases(items, texts)


def _occurrences(phrases: Phrases, which: int, begins: np.ndarray, ends: np.ndarray, positions: np.ndarray,
                 slop: int) -> np.ndarray:
    """Where a phrase begins in a segment, each word up to ``slop`` words off its place."""
    terms = phrases.places[phrases.starts[which]: phrases.starts[which] + phrases.lengths[which]]
    found = None
    for offset in np.argsort(ends[terms] - begins[terms], kind="stable"):
        term = terms[offset]
        shifted = positions[begins[term]: ends[term]] - offset
        if found is None:
            found = shifted
        else:
            near = np.searchsorted(shifted, found - slop)
            near[near == len(shifted)] -= 1
            found = found[np.abs(shifted[near] - found) <= slop]
        if not len(found):
            break
    return found


def find_phrases(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Stretches of documents that match phrases: segment, doc (its number there), item, first and last word.

    With ``slop`` 0 only exact phrases match; otherwise also their words in proximity,
    each at most ``slop`` places from where the phrase has it.  Overlapping matches of
    one item are one stretch.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                terms, ends, positions = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                    for name, kind in (("terms", "<u8"), ("ends", "<i4"), ("positions", "<i4")))
                sizes = batch.column("sizes")[row].values.to_numpy()
                if not len(terms) or not len(known.terms):
                    continue
                at = np.minimum(np.searchsorted(terms, known.terms), len(terms) - 1)
                there = terms[at] == known.terms
                last = np.where(there, ends[at], 0)
                first = np.where(there & (at > 0), ends[at - 1], 0)
                absent = np.concatenate([[0], np.cumsum(~there[known.places])])
                possible = np.flatnonzero(absent[known.starts + known.lengths] == absent[known.starts])
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                out: dict[tuple[int, str], list[list[int]]] = {}
                for which in possible:
                    length = int(known.lengths[which])
                    begin = _occurrences(known, which, first, last, positions, slop)
                    begin = begin[(begin >= 0) & (begin + length <= bounds[-1])]
                    doc = np.searchsorted(bounds, begin, side="right") - 1
                    inside = begin + length <= bounds[doc + 1]
                    for d, b in zip(doc[inside].tolist(), (begin - bounds[doc])[inside].tolist(), strict=True):
                        spans = out.setdefault((d, known.items[which]), [])
                        if spans and spans[-1][0] <= b <= spans[-1][1] + 1:
                            spans[-1][1] = max(spans[-1][1], b + length - 1)
                        else:
                            spans.append([b, b + length - 1])
                found = [(d, item, *span) for (d, item), spans in out.items() for span in spans]
                if found:
                    doc, item, begin, end = zip(*found, strict=True)
                    yield pa.record_batch({
                        "segment": pa.array([batch.column("segment")[row].as_py()] * len(doc), pa.int64()),
                        "doc": pa.array(doc, pa.int32()), "item": pa.array(item, pa.string()),
                        "first": pa.array(begin, pa.int32()), "last": pa.array(end, pa.int32())})

    return (index.select("segment", "terms", "ends", "positions", "sizes")
            .mapInArrow(search, "segment long, doc int, item string, first int, last int"))


def measure(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns one row for each row of ``docs``: key, n_words, n_hit (words inside a
    benchmark phrase), items (those with a phrase in it, as sorted strings) and
    contaminated: whether at least a twentieth of its words is hit.
    """
    index = build_index(docs, session.work_path(docs.sparkSession, "phrase-index"), key)
    words = index.select("segment", F.posexplode(F.arrays_zip("keys", "sizes")).alias("doc", "of")).select(
        "segment", "doc", F.col("of.keys").alias(key), F.col("of.sizes").cast("long").alias("n_words"))
    found = None
    for phrases in phrase_blocks(benchmark, item):
        part = find_phrases(index, phrases)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "segment long, doc int, item string, first int, last int")
    hits = (found.groupBy("segment", "doc").agg(
                F.array_sort(F.collect_set("item")).alias("items"),
                F.collect_set(F.struct("first", "last")).alias("spans"))
            .withColumn("n_hit", F.size(F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s["first"], s["last"]))))).cast("long")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return words.join(hits, ["segment", "doc"], "left").select(
        key, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))
