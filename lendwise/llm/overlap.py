"""Group documents whose sets of five-word shingles overlap strongly.

The join finds all pairs with a Jaccard similarity of at least 0.8 without comparing
all of them.  A set's shingle hashes are dealt over pieces of a sketch; in each piece
they are combined by exclusive or, so a shingle that only one of two sets has changes
one piece at most, and the sketches' distance never exceeds the sets' difference.
Similar sets differ in at most D shingles, so of any D + 1 pieces that both rank
first, one is equal in both.  Only such pieces are joined, within bands of set size,
and the pairs found are checked by their sketches' distance, then on the full sets.
Pieces that many documents have, such as those of a common passage, rank last, and
fuller pieces before emptier ones, so that pieces hardly ever agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm.components import connected_components
from lendwise.llm.words import SPACED, mix, slices, split_words, window_hashes
from lendwise.sources.tables import remove_folders

SHINGLE_WORDS = 5
#: Least similarity, in percent.
PERCENT = 80
#: Sizes within a band differ by this factor; pieces of a sketch hold so many shingles on average at most.
BAND, FILL, FEWEST_PIECES = 1.5, 2.5, 32
#: Pieces found in OFTEN of one in SAMPLE documents rank last; the table of them has so many places.
SAMPLE, OFTEN, PLACES = 16, 3, 1 << 20
#: Bits of the brief sketch that a set takes along to its pieces, at most; it bounds their differences too.
BRIEF_BITS = 2048
#: Sets of a piece that are compared with each other at first.
PART_SETS = 16
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _store(table: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write a table and read it again; the shuffle files behind it are removed once it stands.

    Otherwise they would stay until Spark next collects garbage, and add up over the steps.
    """
    conf = table.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES)
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        table.write.partitionBy(*partitions).parquet(path)
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after another, and where each begins.

    A text of fewer than five words has all of them as its only shingle.
    """
    words = split_words(texts, SPACED, lower=True)
    hashes, counts = words.hashes(), np.diff(words.bounds)
    full = window_hashes(hashes, SHINGLE_WORDS)
    short = {n: window_hashes(hashes, n) for n in range(1, SHINGLE_WORDS)}
    none = np.empty(0, np.uint64)
    sets = []
    for begin, count in zip(words.bounds[:-1].tolist(), counts.tolist(), strict=True):
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(full[begin: begin + count - SHINGLE_WORDS + 1]))
        else:
            sets.append(mix(short[count][begin: begin + 1] + np.uint64(count)) if count else none)
    return np.concatenate(sets or [none]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set that doesn't depend on order; 0 for an empty set."""
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return np.where(np.diff(bounds) > 0, mix(np.diff(totals[bounds]) + np.diff(bounds).astype(np.uint64)), 0).view(np.int64)


def _most_changes(sizes: np.ndarray) -> np.ndarray:
    """How many shingles a set of this size and a similar one differ in, at most."""
    largest = sizes * 100 // PERCENT
    return (sizes + largest) * (100 - PERCENT) // (100 + PERCENT)


def _pieces(shingles: np.ndarray, bounds: np.ndarray, bands: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces by which each set is joined in its band: the set's number and the piece."""
    sizes = np.diff(bounds)
    pieces = np.maximum(np.ceil(BAND ** (bands + 1) / FILL), FEWEST_PIECES).astype(np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = ((shingles >> np.uint64(32)) * pieces[owner]) >> np.uint64(32)  # ascends, as the hashes do
    begins = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])))
    parity = np.bitwise_xor.reduceat(np.uint64(1) << (shingles & np.uint64(63)), begins)
    whole = np.bitwise_xor.reduceat(shingles, begins)
    owner, place = owner[begins], place[begins]
    # Whole hashes tell pieces apart; their parities in 64 bits only say how full a piece is.
    key = mix(whole ^ mix((bands[owner].astype(np.uint64) << np.uint64(40)) + place))
    last = frequent[(key & np.uint64(PLACES - 1)).astype(np.int64)]
    rank = np.lexsort((key, last * 64 - np.bitwise_count(parity).astype(np.int8), owner))
    owner, key = owner[rank], key[rank]
    starts = np.searchsorted(owner, np.arange(len(sizes)))
    first = np.arange(len(owner)) - starts[owner] <= _most_changes(sizes)[owner]
    return owner[first], key[first]


def _parities(shingles: np.ndarray, bounds: np.ndarray, most: int = 1 << 40) -> pa.Array:
    """A bit sketch of each set, of the next power of two from its size on: the parities of its hashes."""
    sizes = np.diff(bounds)
    bits = np.minimum(np.exp2(np.ceil(np.log2(np.maximum(sizes, 64)))), most).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = starts[owner] + (shingles & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    parity = (np.bincount(at, minlength=starts[-1]) & 1).astype(np.uint8)
    longs = np.packbits(parity, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays((starts // 64).astype(np.int32), longs)


def _sketch(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces with the sets that have them, and a row without piece for each document.

    Sets of one slice that share a piece are tied to the first of them here, so that
    only one row of a frequent piece leaves each slice without a ``pivot``.  It is
    ``single`` if no other set of the slice has the piece.
    """
    for batch in slices(batches):
        shingles, bounds = shingle_sets(batch.column("text"))
        ids = _set_ids(shingles, bounds)
        yield pa.record_batch({"piece": pa.nulls(len(ids), pa.int64()), "set_id": pa.array(ids),
                               "pivot": pa.array(np.diff(bounds)), "key": batch.column("key"),
                               "parities": _parities(shingles, bounds),
                               "brief": _parities(shingles, bounds, BRIEF_BITS),
                               "single": pa.nulls(len(ids), pa.bool_())})
        _, kept = np.unique(ids, return_index=True)
        kept = kept[ids[kept] != 0]
        if not len(kept):
            continue
        sizes = np.diff(bounds)[kept]
        which = np.repeat(bounds[kept] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        shingles, bounds, ids = shingles[which], np.concatenate([[0], np.cumsum(sizes)]), ids[kept]
        bands = np.floor(np.log(sizes) / np.log(BAND) + 1e-9).astype(np.int64)
        owner, key = _pieces(shingles, bounds, bands, frequent)
        # A set near the upper end of its band may also be like a larger one of the next.
        upper = np.floor(np.log(sizes * 100 // PERCENT) / np.log(BAND) + 1e-9).astype(np.int64) > bands
        above, more = _pieces(shingles, bounds, bands + 1, frequent)
        owner = np.concatenate([owner, above[upper[above]]])
        key = np.concatenate([key, more[upper[above]]])
        order = np.lexsort((ids[owner], key))
        key, ids = key[order].view(np.int64), ids[owner[order]]
        begins = np.append(True, key[1:] != key[:-1])
        pivot = ids[np.flatnonzero(begins)][np.cumsum(begins) - 1]
        single = begins & np.append(begins[1:], True)
        order = np.argsort(ids, kind="stable")  # rows of one set in a row take less room in a shuffle
        key, ids, pivot, begins, single = key[order], ids[order], pivot[order], begins[order], single[order]
        yield pa.record_batch({"piece": pa.array(key), "set_id": pa.array(ids), "pivot": pa.array(pivot, mask=begins),
                               "key": pa.nulls(len(ids), batch.schema.field("key").type),
                               "parities": pa.nulls(len(ids), pa.list_(pa.int64())),
                               "brief": pa.nulls(len(ids), pa.list_(pa.int64())), "single": pa.array(single)})


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shingles, bounds = shingle_sets(batch.column("text"))
        rows = pa.record_batch({"set_id": batch.column("set_id"), "shingles": pa.ListArray.from_arrays(
            bounds.astype(np.int32), shingles.view(np.int64))})
        # Of rows that share a key, only the wanted text counts.
        yield rows.filter(pa.array(_set_ids(shingles, bounds) == rows.column("set_id").to_numpy()))


def _close(n1: Column, p1: Column, n2: Column, p2: Column) -> Column:
    """Whether the sizes and sketches of two sets allow enough similarity."""
    # The sketch of the larger set may be twice as long; its halves combine to the shorter one.
    half = F.least(F.size(p1), F.size(p2))
    folded = [F.when(F.size(p) == half, p).otherwise(
        F.zip_with(F.slice(p, F.lit(1), half), F.slice(p, half + 1, half), lambda x, y: x.bitwiseXOR(y)))
        for p in (p1, p2)]
    distance = F.aggregate(F.zip_with(*folded, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    return ((100 * F.least(n1, n2) >= PERCENT * F.greatest(n1, n2))
            & ((100 + PERCENT) * distance <= (100 - PERCENT) * (n1 + n2)))


def _plausible(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sizes and sketches allow enough similarity."""
    about = described.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("parities").alias("p"))
    one = about.select(F.col("set_id").alias("a"), F.col("n").alias("n1"), F.col("p").alias("p1"))
    other = about.select(F.col("set_id").alias("b"), F.col("n").alias("n2"), F.col("p").alias("p2"))
    close = _close(F.col("n1"), F.col("p1"), F.col("n2"), F.col("p2"))
    return pairs.join(one, "a").join(other, "b").filter(close).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    return (pairs.join(one, "a").join(other, "b")
            .filter(100 * common >= PERCENT * (F.size("one") + F.size("other") - common)).select("a", "b"))


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document: (key, n_shingles, component_id).

    Documents are linked when their shingle sets have a Jaccard similarity of 0.8 or
    more; component_id is the smallest key that a document reaches by links.  Texts
    without words and null texts link with nothing.  Rows with equal keys are one document
    if their texts are alike.

    Sets are told apart by 64-bit hashes.  Pairs are first checked between each set and
    the first one that shares a piece, then with a few of other groups there; only sets that
    this leaves apart are compared with all others, so a large group of near copies isn't
    compared in full.  The result is stored, and the tables behind it are removed.
    """
    spark = docs.sparkSession
    work = session.work_path(spark, "overlap")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    columns = f"piece long, set_id long, pivot long, key {kind}, parities array<long>, brief array<long>, single boolean"
    # The sample only decides which pieces rank last; any ranking finds all pairs.
    sampled = (rows.filter(F.pmod(F.xxhash64("key"), F.lit(SAMPLE)) == 0)
               .mapInArrow(lambda batches: _sketch(batches, np.zeros(PLACES, bool)), columns).filter("piece is not null"))
    places = (sampled.groupBy("piece").count().filter(F.col("count") >= OFTEN)
              .select((F.col("piece").bitwiseAND(PLACES - 1)).cast("int").alias("place")).distinct().toPandas()["place"])
    frequent = np.zeros(PLACES, bool)
    frequent[places.to_numpy(np.int64)] = True
    pieces = rows.mapInArrow(lambda batches: _sketch(batches, frequent), columns)
    # Only rows without a pivot meet at their piece; all others may go anywhere.
    meeting = F.when(F.col("pivot").isNull(), F.col("piece")).otherwise(F.xxhash64("piece", "set_id", "key"))
    in_order = Window.partitionBy("meeting").orderBy("set_id")
    by_piece = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(F.when(F.col("pivot").isNull(), F.col("set_id")), ignorenulls=True).over(by_piece)
    # A piece of two sets only is done with once these are compared; most shared pieces are like that.
    two = (F.col("pivot").isNull() & (F.row_number().over(in_order) == 2) & F.lead("set_id").over(in_order).isNull()
           & F.min("single").over(by_piece))
    # The shuffle carries each piece once: rows that meet at theirs have it in "meeting" only.
    dealt = pieces.withColumns({"meeting": meeting, "piece": F.when(F.col("pivot").isNotNull(), F.col("piece"))})
    found = _store(
        dealt.withColumns({"piece": F.when(F.col("pivot").isNull(), F.col("meeting")).otherwise(F.col("piece")),
                           "pivot": F.coalesce("pivot", first), "two": two})
        .filter("piece is null or set_id <> pivot").withColumn("document", F.col("piece").isNull())
        .drop("meeting", "single"),
        f"{work}/sketches", "document")
    described = found.filter("document").select("key", F.col("pivot").alias("n_shingles"), "set_id", "parities", "brief")
    shared = found.filter("not document").select("piece", "set_id", "pivot", "two")

    def check(pairs: DataFrame, number: int) -> DataFrame:
        """Write the similar ones of the pairs, and return all links found so far."""
        likely = _store(_plausible(pairs, described), f"{work}/pairs-{number}")
        ids = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = described.join(ids, "set_id").groupBy("set_id").agg(F.min("key").alias("key"))
        sets = _store(rows.join(wanted, "key").mapInArrow(_shingles, "set_id long, shingles array<long>"),
                      f"{work}/shingles-{number}")
        _store(_similar(likely, sets), f"{work}/links/round={number}")
        return spark.read.parquet(f"{work}/links").select("a", "b")

    pairs = shared.select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")).distinct()
    groups = connected_components(check(pairs, 1))
    # Each step is written before the next, so their shuffle files never stand side by side.
    shared = _store(shared.filter("not two").select("piece", F.explode(F.array("set_id", "pivot")).alias("set_id")).distinct(),
                    f"{work}/shared")

    about = described.groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("brief").alias("p"))

    def still_apart(number: int, least: int, parts: Column) -> DataFrame:
        """Likely pairs of sets of different groups that share a piece of ``least`` sets or more, within its parts."""
        members = _store(shared.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
                         .withColumn("component", F.coalesce("component", "set_id")), f"{work}/members-{number}")
        # Pieces that the same sets have lead to the same pairs; one of them is enough.
        mixed = (members.groupBy("piece")
                 .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
                      F.bit_xor(F.xxhash64("set_id")).alias("who"))
                 .filter((F.col("n") >= least) & (F.col("low") != F.col("high")))
                 .groupBy("n", "who").agg(F.min("piece").alias("piece")))
        # Sets bring their brief sketches to the pieces, so pairs that can't be similar never leave the join.
        left = _store(members.join(mixed.select("piece", "n"), "piece").withColumn("part", parts), f"{work}/mixed-{number}").join(about, "set_id")
        one, other = left.alias("one"), left.alias("other")
        return (one.join(other, (F.col("one.piece") == F.col("other.piece")) & (F.col("one.part") == F.col("other.part"))
                         & (F.col("one.component") < F.col("other.component"))
                         & _close(F.col("one.size"), F.col("one.p"), F.col("other.size"), F.col("other.p")))
                .select(F.least("one.set_id", "other.set_id").alias("a"), F.greatest("one.set_id", "other.set_id").alias("b"))
                .distinct())

    # First within parts of a piece that hold a few sets each: this is all for most pieces, and joins
    # nearly all of a large group of near copies.  Then all sets of larger pieces that are still apart.
    groups = connected_components(check(still_apart(2, 3, F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / PART_SETS))), 2))
    groups = connected_components(check(still_apart(3, PART_SETS + 1, F.lit(0).cast("long")), 3))
    known = described.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    first = known.filter("component is not null").groupBy("component").agg(F.min("key").alias("first"))
    result = _store(known.join(first, "component", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("first", "key").alias("component_id")), session.work_path(spark, "overlap-groups"))
    remove_folders(spark, [work])
    return result
