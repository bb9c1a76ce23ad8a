"""Watch whether the loans being scored still resemble those that the model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain
from lendwise.functions import parsing
from lendwise.operators import ranking, requests
from lendwise.plans import training
from lendwise.sources import tables

#: Edges cut the baseline into so many parts of near equal size.
PARTS = 10


def _stacked(rows: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """``feature, value`` for every present number of the columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return rows.select(*keep, F.explode(pairs).alias("pair")).select(*keep, "pair.*").filter(parsing.present_number(F.col("value")))


def ranked_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, value, n, before_n``: how often each value of the columns occurs, and how many values are smaller.

    Values are counted before they are ranked, and ranked in ranges, so a column of any
    length is sorted by many tasks.
    """
    counts = _stacked(rows, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return ranking.totals_before(counts, ["feature"], "value", ["n"])


def quantile_edges(rows: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """For each column the exact quantiles that cut it into ten parts; equal ones count once."""
    return _edges(ranked_values(rows, columns), columns)


def _edges(ranked: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """The quantile edges of ranked values; nine numbers a column reach the driver."""
    total = ranked.groupBy("feature").agg(F.sum("n").alias("total"))
    # A value is the k-th edge if the rows up to it reach k tenths of all and those before it don't.
    reached = [F.when((PARTS * F.col("before_n") < k * F.col("total")) & (PARTS * (F.col("before_n") + F.col("n")) >= k * F.col("total")), 1)
               for k in range(1, PARTS)]
    found = ranked.join(total, "feature").filter(F.coalesce(*reached).isNotNull()).select("feature", "value").collect()
    return {c: sorted(r["value"] for r in found if r["feature"] == c) for c in columns}


def _bin_counts(pairs: DataFrame, edges: dict[str, list[float]], n: Column, *by: str) -> DataFrame:
    """How many values of each feature lie in each bin, as an array; a value's bin is the number of edges below it."""
    cuts = F.create_map(*[x for feature, values in edges.items()
                          for x in (F.lit(feature), F.array(*map(F.lit, values)).cast("array<double>"))])
    place = F.size(F.filter(cuts[F.col("feature")], lambda edge: edge < F.col("value")))
    counted = pairs.groupBy(*by, "feature", place.alias("bin")).agg(F.sum(n).alias("n"))
    bins = [F.sum(F.when(F.col("bin") == k, F.col("n")).otherwise(0)) for k in range(PARTS)]
    return counted.groupBy(*by, "feature").agg(F.array(*bins).alias("counts"), F.sum("n").alias("n"))


def _shares(counts: Column, total: Column, n_bins: Column) -> Column:
    return F.transform(F.slice(counts, F.lit(1), n_bins), lambda n: (n + 0.5) / (total + 0.5 * n_bins))


def feature_drift(baseline: DataFrame, live: DataFrame, by: str, columns: Sequence[str] = domain.NUMERIC_FEATURES,
                  count: str = "n_requests") -> DataFrame:
    """``by, feature, n_live, psi``: the population stability index of each feature of ``live`` against ``baseline``.

    A row of ``live`` counts ``count`` times.  Every bin holds half a value more than it has,
    so empty ones have a share too.
    """
    ranked = ranked_values(baseline, columns)
    edges = _edges(ranked, columns)
    sizes = F.create_map(*[F.lit(x) for c in columns for x in (c, len(edges[c]) + 1)])
    # The counted values tell the bins too, so the baseline's rows are read once.
    known = _bin_counts(ranked, edges, F.col("n")).select(
        "feature", F.col("counts").alias("base_counts"), F.col("n").alias("base_n"))
    seen = _bin_counts(_stacked(live, columns, by, count), edges, F.col(count), by).join(known, "feature").withColumn("bins", sizes[F.col("feature")])
    pairs = F.arrays_zip(_shares(F.col("counts"), F.col("n"), F.col("bins")).alias("live"),
                         _shares(F.col("base_counts"), F.col("base_n"), F.col("bins")).alias("base"))
    psi = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["live"] - p["base"]) * F.log(p["live"] / p["base"]))
    return seen.select(by, "feature", F.col("n").alias("n_live"), psi.alias("psi"))


def monitor_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far the requested loans of each day lie from the training history, for each model input."""
    history = tables.read_parquet(spark, training.prepared(spark, base).history)
    ids = requests.request_ids(requests.decode_requests(tables.loan_requests(spark, base)))
    # Counted per loan and day first, so a loan with many requests brings one row to the join.
    asked = ids.groupBy("id", requests.utc_day("broker_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_requests"))
    return feature_drift(history, tables.served_loans(spark, base).join(asked, "id"), "day")
