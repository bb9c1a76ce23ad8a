"""Each operator applied to a folder of corpus tables.

Every function takes ``(spark, base)``, where ``base`` holds the tables
documents, labels, benchmark, embeddings and pages as Parquet.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm import (
    contamination,
    language,
    licenses,
    likelihood,
    middles,
    mixing,
    overlap,
    periods,
    repeats,
    sharding,
    toxicity,
    vectors,
    warc,
)
from lendwise.sources.tables import table_path


#: Probability from which a document counts as toxic.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixing.mix_sources(_table(spark, base, "documents")).drop("source")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of each document: 40 shards of near equal bytes, equal texts together."""
    docs = sharding.assign_shards(_table(spark, base, "documents")).select(
        "doc_id", sharding.row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return sharding.number_slots(docs).withColumn("grown_shard", F.lit(None).cast("int"))


def _remainder(divisor: int) -> Column:
    """A fixed fold of the documents: the checksum of the id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = _table(spark, base, "documents")
    model = language.learn(docs.filter(_remainder(3) != 1))
    return language.identify(docs, model, "doc_id", (_remainder(3) == 1).alias("held_out"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is toxic, learned from three quarters of the labels."""
    docs = _table(spark, base, "documents")
    model = toxicity.learn(docs, _table(spark, base, "labels").filter(_remainder(4) != 2))
    scored = toxicity.score_texts(docs, model, "doc_id", (_remainder(4) == 2).alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def measure_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that stand in benchmark items, and the items found."""
    found = contamination.measure(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def link_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return vectors.link_vectors(_table(spark, base, "embeddings"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Store all pages as web archives and read their records back."""
    files = warc.write_archives(_table(spark, base, "pages"), session.work_path(spark, "archives"),
                                datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(files, payloads=False).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def group_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return overlap.group_similar(_table(spark, base, "documents"))


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat an earlier passage, and a checksum of the others."""
    return repeats.remove_repeats(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def score_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """The log probability of each document, learned from nine tenths of them."""
    scored = likelihood.score_texts(_table(spark, base, "documents"), _remainder(10) != 0)
    return scored.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def find_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document names, and where the three short phrases for them stand."""
    found = licenses.find_notices(_table(spark, base, "documents"))
    short = [notice.label for notice in licenses.BASE_NOTICES]
    named = F.filter("notices", lambda notice: notice["label"].isin(*short))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return found.select("doc_id", "n_words", "notices", named.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"), F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"))


def fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """The form of each document for fill-in-the-middle training, and checksums of it and of the text rebuilt from it."""
    formed = middles.rearrange(_table(spark, base, "documents"))
    restored = middles.restore(F.col("output"), F.col("form"))
    return formed.select("doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                         F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                         F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and checksums of all runs and of the text without them."""
    found = periods.collapse_runs(docs)
    # The greatest length comes first, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
