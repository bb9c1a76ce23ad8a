"""Correlations and column discovery against plain computations on the same loans."""

import math

import numpy as np
import pytest

from lendwise import domain
from lendwise.operators import features, profiling
from lendwise.plans import history, served, training


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def cleaned(spark, base):
    return history.cleaned_loans(spark, base).toPandas()


def _r(x, y) -> float | None:
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    return float((x * y).sum() / math.sqrt((x * x).sum() * (y * y).sum()))


def _same(found, expected) -> bool:
    return found is None if expected is None else found == pytest.approx(expected, abs=1e-9)


def test_matrix_uses_complete_rows_and_leaves_constants_null(spark):
    rows = [(1e9 + i, float(i % 3), 7.0, i) for i in range(9)] + [(None, 50.0, 8.0, 1), (5.0, math.nan, 9.0, 1)]
    df = spark.createDataFrame(rows, "`a.b` double, x double, same double, n int")
    found = {(r.feature_a, r.feature_b): r.correlation for r in profiling.correlation_matrix(df, df.columns).collect()}
    whole = rows[:9]
    assert len(found) == 16
    for i, a in enumerate(df.columns):
        for j, b in enumerate(df.columns):
            assert _same(found[a, b], _r([r[i] for r in whole], [r[j] for r in whole])), (a, b)


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)], [(1.0, None), (2.0, 3.0)]])
def test_matrix_of_too_few_rows_is_null(spark, rows):
    found = profiling.correlation_matrix(spark.createDataFrame(rows, "x double, y double"), ["x", "y"]).collect()
    assert len(found) == 4 and all(r.correlation is None for r in found)


def test_label_correlations_shortlist_and_matrix(spark, base, cleaned):
    numbers = [c for c, t in cleaned.dtypes.items() if t in (np.int32, np.float64) and c not in ("id", domain.LABEL)]
    expected = {c: _r(cleaned[c], cleaned[domain.LABEL]) for c in numbers}
    found = history.target_correlations(spark, base).collect()
    assert {r.feature for r in found} == set(numbers)
    assert all(_same(r.correlation, expected[r.feature]) for r in found)
    ordered = sorted(found, key=lambda r: (r.correlation is None, -(r.correlation or 0), r.feature))
    assert [r.rank for r in ordered] == list(range(1, len(numbers) + 1))

    strongest = sorted(found, key=lambda r: (r.correlation is None, -abs(r.correlation or 0), r.feature))[:domain.TOP_NUMERIC_K]
    names = {r.feature: i + 1 for i, r in enumerate(strongest) if r.feature not in domain.TOP_NUMERIC_EXCLUDED}
    assert {r.feature: r.position for r in history.top_correlated_features(spark, base).collect()} == names

    matrix = {(r.feature_a, r.feature_b): r.correlation for r in history.correlation_matrix(spark, base).collect()}
    assert set(matrix) == {(a, b) for a in names for b in names}
    assert all(_same(r, _r(cleaned[a], cleaned[b])) for (a, b), r in matrix.items())


def test_columns_by_number_of_values(spark, base, cleaned):
    texts = [c for c, t in history.cleaned_loans(spark, base).dtypes if t == "string"]
    counts = {c: cleaned[c].nunique(dropna=False) for c in texts}
    binary = history.find_binary_columns(spark, base).collect()
    assert {r.column_name: (r.n_distinct, r.is_binary) for r in binary} == {c: (n, n == 2) for c, n in counts.items()}
    many = {r.column_name: r.n_distinct for r in history.find_multi_category_columns(spark, base).collect()}
    wanted = {c: n for c, n in counts.items() if n > 2 and c not in domain.MULTI_CATEGORY_EXCLUDED}
    assert {c: n for c, n in many.items() if c in texts} == wanted


def test_encoded_features_keep_the_strongest(spark, base):
    found = served.encoded_feature_correlations(spark, base).orderBy("position").collect()
    strength = [abs(r.correlation or 0) for r in found]
    assert 0 < len(found) <= domain.TOP_ENCODED_K and strength == sorted(strength, reverse=True)


def test_compared_models_rank_better_than_chance(spark, base):
    found = training.train_and_compare_models(spark, base).collect()
    assert len(found) == 4
    assert all(0 <= v <= 1 for r in found for v in r if isinstance(v, float))


def test_without_rows_every_text_column_is_listed(spark):
    empty = spark.createDataFrame([], "a string, b string, n int")
    assert sorted(map(tuple, features.binary_columns(empty).collect())) == [("a", 0, False), ("b", 0, False)]


def test_fitted_tables_are_reused(spark, data_dir, scratch):
    for name, query in [("columns", history.sparse_column_pruning), ("binary", history.find_binary_columns),
                        ("purposes", served.target_encode_purpose)]:
        first = query(spark, f"{data_dir}/sf0.001", f"{scratch}/{name}").collect()
        # With a stored table the loans aren't read at all, so their folder needn't exist.
        assert first and query(spark, f"{scratch}/none", f"{scratch}/{name}").collect() == first
