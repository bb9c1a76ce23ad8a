"""Logistic models for all segments of a table at once.

Each Newton step is one aggregation: every task sums the gradient and the curvature of the
segments that it sees, and Spark adds these sums up.  The number of jobs is that of the
steps, whatever the number of segments, and a large segment is summed by all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import domain
from lendwise.functions import scoring

#: Newton steps at most, and the change of a coefficient (in standard deviations) that ends them.
STEPS, TOLERANCE = 30, 1e-8
WEIGHTS_SCHEMA = "segment string, feature string, slot int, weight double"


def _design(batch: pa.RecordBatch, numeric: Sequence[str], terms: Sequence[str], center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """One row a loan: 1, the standardised numbers, and a 0 or 1 for each term."""
    numbers = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in numeric], axis=1)
    term = batch.column("__term").to_numpy(zero_copy_only=False)
    known = np.stack([term == t for t in terms], axis=1) if terms else np.empty((len(term), 0))
    return np.concatenate([np.ones((len(term), 1)), (numbers - center) / scale, known], axis=1)


def fit_segments(rows: DataFrame, segment: str, numeric: Sequence[str] = domain.NUMERIC_FEATURES, term: str = domain.TERM_COLUMN,
                 label: str = domain.LABEL) -> DataFrame:
    """``segment, feature, slot, weight``: an unregularised logistic model of each segment with both labels.

    Inputs and slots are those of the deployed model, so each segment's rows can be used as
    its coefficients.  ``rows`` have no missing inputs.  The coefficients are sized by
    segments and features and pass through the driver in every step.
    """
    spark = rows.sparkSession
    terms = [r[term] for r in rows.filter(F.col(term).isNotNull()).groupBy(term).count().orderBy(F.desc("count"), term).collect()]
    measures = [f(F.col(c).cast("double")).alias(f"{name}_{c}") for name, f in (("mean", F.avg), ("std", F.stddev_pop)) for c in numeric]
    about = rows.groupBy(segment).agg(*measures, F.min(label).alias("least"), F.max(label).alias("most")).collect()
    scales = {r[segment]: (np.array([r[f"mean_{c}"] for c in numeric]), np.array([r[f"std_{c}"] or 1.0 for c in numeric]))
              for r in about if r["least"] != r["most"] and r[segment] is not None}
    size = 1 + len(numeric) + len(terms)
    weights = {s: np.zeros(size) for s in scales}
    inputs = rows.filter(F.col(segment).isin(list(scales))).select(
        F.col(segment).alias("__segment"), F.col(term).alias("__term"), F.col(label).cast("double").alias("__label"),
        *[F.col(c).cast("double").alias(c) for c in numeric])

    def sums(now: dict[str, np.ndarray]):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {s: np.zeros(size + size * size) for s in now}
            for batch in batches:
                names = batch.column("__segment").to_numpy(zero_copy_only=False)
                for s in set(names) & set(now):
                    part = batch.filter(pa.array(names == s))
                    x = _design(part, numeric, terms, *scales[s])
                    p = 1 / (1 + np.exp(-np.clip(x @ now[s], -30, 30)))
                    total[s][:size] += x.T @ (part.column("__label").to_numpy() - p)
                    total[s][size:] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
            for s, values in total.items():
                yield pa.record_batch({"segment": pa.array([s] * len(values)), "place": pa.array(np.arange(len(values), dtype=np.int32)),
                                       "value": pa.array(values)})
        return add

    open_segments = dict(weights)
    for _ in range(STEPS):
        if not open_segments:
            break
        added = inputs.filter(F.col("__segment").isin(list(open_segments))).mapInArrow(
            sums(open_segments), "segment string, place int, value double").groupBy("segment", "place").agg(F.sum("value").alias("value"))
        step = {s: np.zeros(size + size * size) for s in open_segments}
        for r in added.collect():
            step[r["segment"]][r["place"]] = r["value"]
        for s, values in step.items():
            # The terms of all loans add up to the constant, so the smallest of the equal solutions is taken.
            change = np.linalg.lstsq(values[size:].reshape(size, size), values[:size], rcond=1e-10)[0]
            change *= min(1.0, 5.0 / max(np.abs(change).max(), 1e-300))
            weights[s] = open_segments[s] + change
            if np.abs(change).max() < TOLERANCE:
                del open_segments[s]
            else:
                open_segments[s] = weights[s]
    found = []
    for s, w in weights.items():
        center, scale = scales[s]
        numbers = w[1: 1 + len(numeric)] / scale
        found.append((s, scoring.INTERCEPT, None, float(w[0] - numbers @ center)))
        names = [*numeric, *[f"{scoring.TERM_PREFIX}{t}" for t in terms]]
        found += [(s, name, slot, float(value)) for slot, (name, value) in enumerate(zip(names, [*numbers, *w[1 + len(numeric):]], strict=True))]
    return spark.createDataFrame(found, WEIGHTS_SCHEMA)


def segment_probability(weights: DataFrame, segment: str):
    """p_good by the model of each loan's segment, NULL where it has none; for a few segments."""
    by_segment: dict[str, list] = {}
    for row in weights.collect():
        by_segment.setdefault(row["segment"], []).append(row)
    chosen = F.lit(None).cast("double")
    for name, rows in by_segment.items():
        chosen = F.when(F.col(segment) == name, scoring.LinearWeights.from_rows(rows).probability()).otherwise(chosen)
    return chosen
