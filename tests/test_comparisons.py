"""Areas, quantile edges, drift and segment models against plain Python and separate fits."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendwise import domain
from lendwise.operators import models, predictions, segments
from lendwise.plans import drift
from lendwise.sources import tables


def test_grouped_auc_counts_every_pair(spark):
    pick = random.Random(4)
    rows = [(pick.choice("ab"), round(pick.random(), 1), pick.choice([0, 1, 1, None])) for _ in range(300)] + [("c", 0.5, 1)]
    found = predictions.grouped_auc(spark.createDataFrame(rows, "g string, p_good double, loan_describe_int int"), ["g"]).collect()
    assert len(found) == 3
    for row in found:
        good = [p for g, p, y in rows if g == row.g and y == 1]
        bad = [p for g, p, y in rows if g == row.g and y == 0]
        won = sum((a > b) + (a == b) / 2 for a in good for b in bad)
        assert (row.n_good, row.n_bad) == (len(good), len(bad))
        assert row.auc == (pytest.approx(won / len(good) / len(bad)) if bad else None)


def test_drift_equals_plain_python(spark):
    pick = random.Random(5)
    base = [(pick.gauss(0, 1), float(pick.randint(0, 3)), 7.0) for _ in range(203)]
    live = [(d, pick.choice([1, 2]), pick.choice([None, math.nan, pick.gauss(d, 2)]), float(pick.randint(1, 9)), 7.0)
            for d in (1, 2) for _ in range(90)]
    names = ["x", "y", "z"]
    baseline = spark.createDataFrame(base, "x double, y double, z double")
    found = {(r.day, r.feature): r for r in drift.feature_drift(
        baseline, spark.createDataFrame(live, "day int, n_requests int, x double, y double, z double"), "day", names).collect()}
    assert len(found) == 6
    cut = drift.quantile_edges(baseline, names)
    for (day, feature), row in found.items():
        at = names.index(feature)
        values = sorted(r[at] for r in base)
        edges = sorted({next(v for i, v in enumerate(values) if 10 * (i + 1) >= k * len(values)) for k in range(1, 10)})
        assert cut[feature] == edges
        weighted = [(r[2 + at], r[1]) for r in live if r[0] == day and r[2 + at] is not None and not math.isnan(r[2 + at])]
        counts = [Counter(), Counter()]
        for v in values:
            counts[0][sum(e < v for e in edges)] += 1
        for v, n in weighted:
            counts[1][sum(e < v for e in edges)] += n
        share = [[(c[b] + 0.5) / (sum(c.values()) + 0.5 * (len(edges) + 1)) for b in range(len(edges) + 1)] for c in counts]
        assert row.n_live == sum(n for _, n in weighted)
        assert row.psi == pytest.approx(sum((b - a) * math.log(b / a) for a, b in zip(*share, strict=True)), abs=1e-12)


def test_drift_reads_the_baseline_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(x):
        read.add(1)
        return x

    baseline = spark.range(50).select(F.udf(seen, "double")(F.col("id").cast("double")).alias("x"))
    live = spark.createDataFrame([(1, 2, 7.0), (1, 1, 90.0)], "day int, n_requests int, x double")
    assert [r.n_live for r in drift.feature_drift(baseline, live, "day", ["x"]).collect()] == [3]
    assert read.value == 50


def test_segment_models_equal_separate_fits(spark, data_dir):
    loans = tables.served_loans(spark, f"{data_dir}/sf0.01").dropna()
    weights = segments.fit_segments(loans, "region")
    scored = loans.withColumn("p_segment", segments.segment_probability(weights, "region"))
    region = loans.groupBy("region").count().orderBy(F.desc("count")).first()["region"]
    own = scored.filter(F.col("region") == region)
    separate = models.fit(own, models.logistic_regression().setTol(1e-10).setMaxIter(500))
    gaps = [abs(r.p_good - r.p_segment) for r in models.predict(separate, own, keep=("p_segment",)).collect()]
    assert gaps and max(gaps) < 1e-4
    assert weights.filter(F.col("segment") == region).count() == len(domain.NUMERIC_FEATURES) + 3
    # A segment with one label only has no model.
    flat = loans.withColumn(domain.LABEL, F.when(F.col("region") == region, 1).otherwise(F.col(domain.LABEL)))
    assert segments.fit_segments(flat, "region").filter(F.col("segment") == region).count() == 0
