"""Prepare later loan exports with the rules and encodings that an earlier run learned.

The first export decides which columns are kept, what fills a region's gaps and how
purpose, term and flags are encoded.  All of it is stored as one version at a path of the
caller's choice.  Later rows only look these values up, so a row is prepared alike alone,
in any part of an export, and on any day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.operators import features
from lendwise.plans import prepare
from lendwise.sources import tables
from lendwise.sources.versions import VersionStore

#: Rows extracted before this time are the first export.
FIRST_EXPORT_UNTIL = datetime(2019, 1, 12, tzinfo=UTC)


@dataclass
class Preparation:
    """What a prepare run learned."""

    rule: prepare.SparseRule
    purposes: DataFrame
    codes: PipelineModel  #: indexes of the flags and the term

    def save(self, spark: SparkSession, store: VersionStore) -> str:
        """Store everything as a new version, put it into use and return its name."""
        version = store.new_version()
        path = store.path(version)
        tables.write_parquet(self.rule.to_frame(spark).coalesce(1), f"{path}/columns")
        tables.write_parquet(self.rule.fills_frame(spark).coalesce(1), f"{path}/fills")
        tables.write_parquet(self.purposes, f"{path}/purposes")
        self.codes.write().save(f"{path}/codes")
        store.use(version)
        return version

    @classmethod
    def load(cls, spark: SparkSession, store: VersionStore, version: str | None = None) -> "Preparation":
        """A stored version, by default the one in use."""
        version = version or store.current()
        if version is None:
            raise FileNotFoundError(f"no preparation is stored at {store.root}")
        path = store.path(version)
        rule = prepare.SparseRule.from_frame(tables.read_parquet(spark, f"{path}/columns"),
                                             fills=tables.read_parquet(spark, f"{path}/fills"))
        return cls(rule, tables.read_parquet(spark, f"{path}/purposes"), PipelineModel.load(f"{path}/codes"))

    def apply(self, raw: DataFrame) -> DataFrame:
        """The rows of an export that survive cleaning, with their encodings; nothing is refitted.

        An unseen purpose gets the overall rate and an unseen term the index after the last;
        rows with an unseen flag text are left out.
        """
        cleaned = prepare.clean_loans(raw, self.rule).cleaned
        encoded = features.TargetEncoding(self.purposes, "purpose").apply(self.codes.transform(cleaned))
        return encoded.select("id", "extracted_at", domain.LABEL, "emp_length_int", "last_pymnt_d", "purpose_encoded",
                              F.col("term_index").cast("int").alias("term_index"), *[f"{c}_binary" for c in domain.FLAG_COLUMNS])


def _code_stages() -> list[StringIndexer]:
    flags = StringIndexer(inputCols=list(domain.FLAG_COLUMNS), outputCols=[f"{c}_binary" for c in domain.FLAG_COLUMNS],
                          handleInvalid="skip", stringOrderType="frequencyDesc")
    term = StringIndexer(inputCol=domain.TERM_COLUMN, outputCol=f"{domain.TERM_COLUMN}_index", handleInvalid="keep",
                         stringOrderType="frequencyDesc")
    return [flags, term]


def learn(spark: SparkSession, raw: DataFrame, out_dir: str) -> Preparation:
    """Run the prepare job on an export, publish its tables at ``out_dir``, and return what it learned."""
    rule = prepare.fit_rules(raw)
    return with_encodings(spark, rule, prepare.run_prepare(spark, raw, out_dir, rule))


def with_encodings(spark: SparkSession, rule: prepare.SparseRule, out: prepare.PrepareOutputs) -> Preparation:
    """The rules of a prepare run, with encodings learned from the rows that it curated."""
    curated = tables.read_parquet(spark, out.curated)
    return Preparation(rule, features.fit_target_encoding(curated, "purpose"), Pipeline(stages=_code_stages()).fit(curated))


def prepare_later_exports(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Later loan exports, prepared with the rules and encodings stored from the first one."""
    raw = tables.loan_history(spark, base)
    store = VersionStore(spark, store_path or session.work_path(spark, "preparations"))
    if store.current() is None:
        first = raw.filter(F.col("extracted_at") < F.lit(FIRST_EXPORT_UNTIL))
        learn(spark, first, session.work_path(spark, "first_export")).save(spark, store)
    later = raw.filter(F.col("extracted_at") >= F.lit(FIRST_EXPORT_UNTIL))
    return Preparation.load(spark, store).apply(later)
