"""Link embeddings of almost the same direction.

Vectors are hashed by the side of random hyperplanes on which they lie, in several
tables.  Two vectors within the threshold fall into one bucket of at least one
table with probability ``RECALL`` or more; every pair in a bucket is then checked by
its exact cosine.  Equal vectors are compared once and counted as often as they
occur.  Large buckets are dealt over many tasks in blocks, and a task returns a
count and one link for each vector, not its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm.components import connected_components

#: Chance that a pair just at the threshold is found.
RECALL = 0.999
#: Vectors that a bucket holds on average, and that a block holds at most on average.
BUCKET, BLOCK = 1000, 1000


def hash_shape(rows: int, threshold: float) -> tuple[int, int]:
    """Bits of a hash and number of tables for a group of ``rows`` vectors."""
    same_side = 1 - math.acos(threshold) / math.pi
    bits = max(1, math.ceil(math.log2(max(rows, 1) / BUCKET))) if rows > BUCKET else 1
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same_side**bits))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def _roots(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through the pairs (a, b)."""
    low = ids.copy()
    while True:
        least = np.minimum(low[a], low[b])
        before = low.copy()
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        if (low == before).all():
            return low


def _link_block(threshold: float):
    """Compare the vectors of one pair of blocks."""

    def link(rows: pa.Table) -> pa.Table:
        table, one, other = (rows.column(c)[0].as_py() for c in ("table", "one", "other"))
        ids, weight, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
        x = _matrix(rows.column("vector"))
        hashes = rows.column("hashes").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        pairs = []
        for start in range(0, len(left), 256):
            some = left[start: start + 256]
            i, j = np.nonzero(x[some] @ x[right].T >= threshold)
            i, j = some[i], right[j]
            keep = i < j if one == other else np.ones(len(i), bool)
            i, j = i[keep], j[keep]
            fresh = ~(hashes[i] == hashes[j]).any(1)  # else an earlier table has found the pair
            pairs.append(np.stack([i[fresh], j[fresh]]))
        i, j = np.concatenate(pairs, 1) if pairs else np.empty((2, 0), np.int64)
        links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": _roots(i, j, ids)[some]})

    return link


def _hash_vectors(bits: int, tables: int):
    def hashes(batches):
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([7, size]).standard_normal((size, tables * bits))
                sides = (_matrix(pa.chunked_array([part.column("vector")])) @ planes > 0).reshape(-1, tables, bits)
                values = (sides << np.arange(bits)).sum(2).astype(np.int64)
                yield pa.record_batch(
                    [*part.columns, pa.ListArray.from_arrays(np.arange(0, values.size + 1, tables, dtype=np.int32), values.ravel())],
                    [*part.schema.names, "hashes"])

    return hashes


def link_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Links between vectors of equal ``label`` whose cosine is at least ``threshold``.

    Returns one row for each row of ``vectors``: key, n_links (other rows linked with
    it), component_id (the smallest key it reaches by links) and kept (whether that
    is itself).  A null label and a vector that is null, empty, zero or has null or
    non-finite components links with nothing.  Vectors of other lengths don't link.
    """
    spark = vectors.sparkSession
    session.checkpoint_root(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = (rows.filter(sound).groupBy("label", "vector")
                .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = hash_shape(largest, threshold)
    kind = distinct.schema["label"].dataType.simpleString()
    element = distinct.schema["vector"].dataType.simpleString()
    hashed = distinct.select("id", "label", "vector", "copies").mapInArrow(
        _hash_vectors(bits, tables), f"id long, label {kind}, vector {element}, copies long, hashes array<long>")
    placed = hashed.select("*", F.size("vector").alias("size"), F.posexplode("hashes").alias("table", "bucket"))
    bucket = ["label", "size", "table", "bucket"]
    blocks = placed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own, other = F.col("block"), F.col("partner")
    dealt = (placed.join(blocks, bucket)
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("one", F.least(own, other)).withColumn("other", F.greatest(own, other)))
    found = (dealt.groupBy(*bucket, "one", "other")
             .applyInArrow(_link_block(threshold), "id long, links long, root long").checkpoint())
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    about = (distinct.join(counts, "id", "left").join(components, "id", "left")
             .select(F.col("label").alias("__label"), F.col("vector").alias("__vector"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    same = sound & (F.col("label") == F.col("__label")) & (F.col("vector") == F.col("__vector"))
    component = F.coalesce("component_id", "id")
    return rows.join(about, same, "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
