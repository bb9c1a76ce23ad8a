"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard.

``run`` applies the stages to the documents table.  Each stage is written to the
shared folder before the next one reads it, so a lost executor costs one stage at
most.  Each takes ``(spark, docs, base)``, where ``base`` holds the tables labels
and benchmark, and all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm import contamination, mixing, overlap, sharding, toxicity
from lendwise.llm.queries import TOXIC_FROM
from lendwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that are not likely toxic, by a model of the labelled ones."""
    model = toxicity.learn(docs, spark.read.parquet(table_path(base, "labels")))
    scored = toxicity.score_texts(docs, model, *docs.columns, name="__toxicity")
    return scored.filter(F.col("__toxicity") < TOXIC_FROM).drop("__toxicity")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group that shares most five-word shingles."""
    first = overlap.group_similar(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = contamination.measure(docs, spark.read.parquet(table_path(base, "benchmark")))
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    return mixing.repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the shard of each document; shards have near equal bytes."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs, work = spark.read.parquet(table_path(base, "documents")), session.work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/stage-{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
