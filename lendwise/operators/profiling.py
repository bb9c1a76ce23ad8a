"""Profiling operators: summaries and Pearson correlations of many columns at once.

No operator here runs a job per column; each returns one row per column or column pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions import parsing


def _pearson(x: Column, y: Column) -> Column:
    """Sample Pearson r; NULL when fewer than two pairs or a side is constant, never an error."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _paired(a: str, b: str) -> tuple[Column, Column]:
    """Both values of a pair, kept only where both are present (not NULL, not NaN)."""
    xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
    both = parsing.present_number(xa) & parsing.present_number(xb)
    return F.when(both, xa), F.when(both, xb)


def target_correlations(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """``feature, correlation, rank``: r of each column with ``target`` on complete pairs, all rows.

    It takes three aggregates a column; where no value is missing, :func:`correlation_matrix`
    gives the same for many columns faster.
    """
    cols = list(columns)
    aggs = []
    for c in cols:
        x, y = _paired(c, target)
        aggs.append(_pearson(x, y).alias(c))
    wide = df.agg(*aggs)
    return ranked(wide.unpivot([], cols, "feature", "correlation"))


def ranked(correlations: DataFrame) -> DataFrame:
    """Add ``rank``: 1 is the highest r, NULLs come last and ties go by feature name.

    The window runs over one row per feature, not over the data.
    """
    order = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("feature").asc())
    return correlations.withColumn("rank", F.row_number().over(order))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, correlation`` for every ordered pair, on rows complete in all columns.

    The partitions add up one matrix of products of centred values, so the work for all
    pairs is a single sum and its result is sized by the columns alone.  r is NULL when a
    side is constant or fewer than two rows are complete.  The rows are read three times:
    write them first if they are costly to make.
    """
    # Numbered names, as column names may hold dots.
    names = [f"c{i}" for i in range(len(columns))]
    rows = df.select(*[F.col(f"`{c}`").cast("double").alias(n) for c, n in zip(columns, names, strict=True)]).dropna()
    limits = rows.agg(F.count(F.lit(1)), *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    varying = [n for n in names if limits[f"min_{n}"] != limits[f"max_{n}"]]
    found = {}
    if varying:
        vectors = VectorAssembler(inputCols=varying, outputCol="row").transform(rows).select("row")
        matrix = Correlation.corr(vectors, "row").first()[0].toArray()
        found = {(a, b): float(matrix[i, j]) for i, a in enumerate(varying) for j, b in enumerate(varying)
                 if not math.isnan(matrix[i, j])}
    pairs = [(a, b, found.get((m, n))) for a, m in zip(columns, names, strict=True) for b, n in zip(columns, names, strict=True)]
    return df.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, correlation double")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, n, mean, stddev, min, max`` as numbers (not text), one aggregation."""
    cols = list(columns)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__max").alias("max")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Int and double columns, in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.DoubleType)) and f.name not in skip]


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def kind_of(dt: T.DataType) -> str:
    if isinstance(dt, (T.LongType, T.IntegerType, T.DoubleType)):
        return "numeric"
    if isinstance(dt, T.StringType):
        return "text"
    return "other"
