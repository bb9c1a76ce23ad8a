"""The deployed logistic model as one Spark expression.

The coefficients arrive as a small table of (feature, slot, weight) rows.  Its
size is bounded by the model's width (one row per vector slot plus the
intercept), so the rows are read once on the driver and folded into a single
arithmetic expression: scoring is then a projection inside whole-stage code
generation, with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise import domain

INTERCEPT = "intercept"
TERM_PREFIX = "term="


@dataclass(frozen=True)
class LinearWeights:
    intercept: float
    numeric: tuple[tuple[str, float], ...]
    term: tuple[tuple[str, float], ...]

    @classmethod
    def from_rows(cls, rows) -> "LinearWeights":
        intercept = 0.0
        numeric: list[tuple[int, str, float]] = []
        term: list[tuple[str, float]] = []
        for r in rows:
            feature, slot, weight = r["feature"], r["slot"], float(r["weight"])
            if feature == INTERCEPT:
                intercept = weight
            elif feature.startswith(TERM_PREFIX):
                term.append((feature[len(TERM_PREFIX):], weight))
            else:
                numeric.append((slot if slot is not None else len(numeric), feature, weight))
        numeric.sort()
        return cls(intercept, tuple((f, w) for _, f, w in numeric), tuple(term))

    @classmethod
    def from_table(cls, weights: DataFrame) -> "LinearWeights":
        """The coefficients of the model's inputs; rows of other features are ignored."""
        used = F.col("feature").isin(INTERCEPT, *domain.NUMERIC_FEATURES) | F.col("feature").startswith(TERM_PREFIX)
        return cls.from_rows(weights.filter(used).select("feature", "slot", "weight").collect())

    def points(self, term_col: str = domain.TERM_COLUMN) -> dict[str, Column]:
        """What each input adds to the score: weight times value, and for the term the weight of its slot, else 0."""
        points = {feature: F.lit(weight) * F.col(feature).cast("double") for feature, weight in self.numeric}
        matching = [F.when(F.col(term_col) == F.lit(text), F.lit(weight)) for text, weight in self.term]
        return points | {term_col: F.coalesce(*matching, F.lit(0.0))}

    def margin(self, term_col: str = domain.TERM_COLUMN) -> Column:
        """z = intercept + sum(weight * feature) + weight of the matching term slot."""
        return sum(self.points(term_col).values(), F.lit(self.intercept))

    def probability(self, term_col: str = domain.TERM_COLUMN) -> Column:
        """p_good = 1 / (1 + exp(-z))."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(term_col)))

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(f for f, _ in self.numeric)


def approve(p_good: str | Column, threshold: float = 0.5) -> Column:
    """Class 1 (good) when the probability exceeds the threshold, else 0."""
    p = F.col(p_good) if isinstance(p_good, str) else p_good
    return F.when(p > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
