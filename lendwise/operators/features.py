"""Feature operators: category discovery, encodings, vector assembly and splits.

Anything learned from data (value frequencies, category indexes, target
rates) is fitted once and kept as a model or a small table, then applied to
later batches without refitting, so a scoring batch can never reshuffle or
lose a feature slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import domain
from lendwise.functions import hashing, parsing

# --- category discovery -------------------------------------------------------------------------


def distinct_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, n_distinct`` per column, NULL counting as one value; exact, and 0 without rows.

    The columns are stacked into (name, value) pairs and deduplicated with a
    map-side partial aggregation, so low-cardinality columns shuffle only a
    handful of rows per task, whatever the row count.
    """
    cols = list(columns)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct long")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    counted = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").fillna(0, ["n_distinct"])


def binary_columns(df: DataFrame) -> DataFrame:
    """String columns with their distinct-value count and whether they take exactly two values."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = distinct_value_counts(df, strings)
    return counts.select("column_name", "n_distinct", (F.col("n_distinct") == 2).alias("is_binary"))


def multi_category_columns(df: DataFrame, exclude: Sequence[str] = domain.MULTI_CATEGORY_EXCLUDED) -> DataFrame:
    """Columns that are neither int nor double, with more than two values, minus ``exclude``."""
    skip = set(exclude)
    cands = [f.name for f in df.schema.fields
             if not isinstance(f.dataType, (T.IntegerType, T.DoubleType)) and f.name not in skip]
    return distinct_value_counts(df, cands).filter(F.col("n_distinct") > 2)


# --- binary encoding ----------------------------------------------------------------------------


def fit_binary_encoder(df: DataFrame, columns: Sequence[str] = domain.FLAG_COLUMNS) -> PipelineModel:
    """Index each flag by descending frequency (ties by text): the most frequent value gets 0.0.

    Frequencies are counted per column over all rows; rows with a NULL in any
    flag are skipped when the encoder is applied.
    """
    indexer = StringIndexer(inputCols=list(columns), outputCols=[f"{c}_binary" for c in columns],
                            handleInvalid="skip", stringOrderType="frequencyDesc")
    return Pipeline(stages=[indexer]).fit(df)


def encode_binary(model: PipelineModel, df: DataFrame, columns: Sequence[str] = domain.FLAG_COLUMNS,
                  keep_originals: bool = False) -> DataFrame:
    """Apply a fitted binary encoder; adds ``<col>_binary`` and drops the originals unless kept."""
    out = model.transform(df)
    return out if keep_originals else out.drop(*columns)


def binary_codes_long(encoded: DataFrame, columns: Sequence[str] = domain.FLAG_COLUMNS) -> DataFrame:
    """One row per loan and flag: ``id, column_name, value, code``."""
    return encoded.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(f"{c}_binary").alias("code"))
        for c in columns
    ])).alias("r")).select("id", "r.*")


# --- target encoding ----------------------------------------------------------------------------


@dataclass
class TargetEncoding:
    """A fitted smoothed target encoding: one row per category plus a NULL row holding the prior."""

    table: DataFrame
    column: str

    def apply(self, df: DataFrame, output: str | None = None) -> DataFrame:
        """Add ``<column>_encoded``; NULL or unseen categories get the prior."""
        out = output or f"{self.column}_encoded"
        known = self.table.filter(F.col(self.column).isNotNull()).select(
            F.col(self.column).alias("__cat"), F.col("encoded").alias("__enc"))
        prior_value = self.table.filter(F.col(self.column).isNull()).collect()[0]["encoded"]
        joined = df.join(known, df[self.column] == known["__cat"], "left")
        return joined.withColumn(out, F.coalesce(F.col("__enc"), F.lit(prior_value))).drop("__cat", "__enc")


def fit_target_encoding(df: DataFrame, column: str, target: str = domain.LABEL,
                        alpha: float = domain.TARGET_ENCODING_ALPHA) -> DataFrame:
    """Per category: ``n, n_good, encoded = (n_good + alpha * prior) / (n + alpha)``, plus a NULL row.

    Fitted on rows with a known target.  The prior (mean target) is taken from
    the per-category sums with a window over the aggregated table, which has
    one row per category, so the rows are aggregated once and never collected.
    """
    rows = df.filter(F.col(target).isNotNull())
    per = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(target)).cast("long").alias("n_good"))
    everything = Window.partitionBy()
    per = per.withColumn("__prior", F.sum("n_good").over(everything) / F.sum("n").over(everything))
    known = per.filter(F.col(column).isNotNull()).select(
        column, "n", "n_good",
        ((F.col("n_good") + F.lit(alpha) * F.col("__prior")) / (F.col("n") + F.lit(alpha))).alias("encoded"))
    prior_row = per.select(F.first("__prior").alias("encoded")).select(
        F.lit(None).cast("string").alias(column), F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("n_good"), "encoded")
    return known.unionByName(prior_row)


# --- term index, one-hot and vector assembly ----------------------------------------------------


def term_stages(term: str = domain.TERM_COLUMN) -> list:
    """Index the term by descending frequency (ties by text), unseen/NULL to an extra index,
    then one-hot encode with that extra index dropped, so an unknown term is all zeros."""
    indexer = StringIndexer(inputCol=term, outputCol=f"{term}_index", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{term}_index"], outputCols=[f"{term}_onehot"], dropLast=True)
    return [indexer, encoder]


def feature_stages(numeric: Sequence[str] = domain.NUMERIC_FEATURES, term: str = domain.TERM_COLUMN) -> list:
    """Term encoding plus the assembler of the twelve numerics and the term slots."""
    assembler = VectorAssembler(inputCols=list(numeric) + [f"{term}_onehot"], outputCol="features",
                                handleInvalid="error")
    return term_stages(term) + [assembler]


def fit_term_encoder(df: DataFrame, term: str = domain.TERM_COLUMN) -> PipelineModel:
    return Pipeline(stages=term_stages(term)).fit(df)


def term_labels(model: PipelineModel) -> list[str]:
    """The fitted term texts in index order (slot order of the one-hot vector)."""
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return list(stage.labelsArray[0])
        if hasattr(stage, "labels"):
            return list(stage.labels)
    raise ValueError("model has no fitted string indexer")


def one_hot_array(vector_col: str | Column) -> Column:
    return vector_to_array(F.col(vector_col) if isinstance(vector_col, str) else vector_col)


def scorable_condition(numeric: Sequence[str] = domain.NUMERIC_FEATURES) -> Column:
    """True when none of the numeric model inputs is NULL or NaN."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & parsing.present_number(F.col(c).cast("double"))
    return cond


def scorable(df: DataFrame, numeric: Sequence[str] = domain.NUMERIC_FEATURES) -> DataFrame:
    return df.filter(scorable_condition(numeric))


def unscorable(df: DataFrame, numeric: Sequence[str] = domain.NUMERIC_FEATURES) -> DataFrame:
    """Rows that cannot be scored, with the missing inputs named in slot order."""
    flagged = F.array(*[F.when(~parsing.present_number(F.col(c).cast("double")), F.lit(c)) for c in numeric])
    return (df.filter(~scorable_condition(numeric))
              .select("id", F.filter(flagged, lambda x: x.isNotNull()).alias("missing")))


def assemble(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``id, features (array<double>), label`` for every scorable row."""
    out = model.transform(scorable(df))
    label = F.col(domain.LABEL) if domain.LABEL in df.columns else F.lit(None).cast("int")
    return out.select("id", vector_to_array("features").alias("features"), label.alias(domain.LABEL))


# --- splits and samples -------------------------------------------------------------------------


def hash_split(df: DataFrame, weights: Sequence[float] = domain.SPLIT_WEIGHTS, seed: int = domain.SEED,
               key: str = "id", names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Add ``split``: each row's part depends only on (seed, key), never on partitioning."""
    total = float(sum(weights))
    u = hashing.uniform(seed, key)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)


def native_split(df: DataFrame, weights: Sequence[float] = domain.SPLIT_WEIGHTS, seed: int = domain.SEED,
                 names: Sequence[str] = ("train", "test")) -> dict[str, DataFrame]:
    """Spark's ``randomSplit``: seeded per partition, so it changes when the data is repartitioned.

    Offered for parity with existing jobs; :func:`hash_split` is the reproducible default.
    """
    return dict(zip(names, df.randomSplit(list(weights), seed)))


def hash_sample(df: DataFrame, fraction: float = domain.SAMPLE_FRACTION, seed: int = domain.SEED,
                key: str = "id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by (seed, key)."""
    return df.filter(hashing.uniform(seed, key) < F.lit(fraction))


def top_by_abs(corrs: DataFrame, k: int, value: str = "correlation", name: str = "feature") -> DataFrame:
    """The first ``k`` rows by absolute value (NULL last, ties by name), with 1-based positions.

    A top-k over a table with one row per feature.
    """
    order = [F.abs(F.col(value)).desc_nulls_last(), F.col(name).asc()]
    top = corrs.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
