import math

from lendwise.operators import cleaning, features, profiling
from lendwise.plans import prepare


def test_status_filter_then_label(spark):
    df = spark.createDataFrame([(s,) for s in [None, "Current", "Oct-2015", "In Grace Period", "Something new"]],
                               "loan_status string")
    out = cleaning.label_outcome(cleaning.exclude_open_statuses(df)).collect()
    assert [(r.loan_status, r.loan_describe_int, r.loan_describe) for r in out] == [
        ("In Grace Period", 0, "bad loan"), ("Something new", 1, "good loan")]


def test_sparse_rule_is_strictly_above(spark):
    rows = [(1 if i >= 2 else None, 1 if i >= 3 else None, "Fully Paid") for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b int, loan_status string")
    rule = prepare.fit_sparse_rule(df)
    assert rule.dropped == ["b"]
    assert math.isclose(rule.fractions["a"], 0.2)
    assert rule.raw_rows == 10 and rule.filtered_rows == 10


def test_group_median_is_lower_median(spark):
    df = spark.createDataFrame([("r", v) for v in [1, 2, 3, 4, None]] + [(None, None), ("empty", None)],
                               "region string, e int")
    out = cleaning.impute_median(df, "e", "region").collect()
    filled = sorted((r.region or "", r.e if r.e is not None else -1) for r in out)
    assert filled == [("", -1), ("empty", -1), ("r", 1), ("r", 2), ("r", 2), ("r", 3), ("r", 4)]


def test_group_mode_ignores_nulls_by_default(spark):
    df = spark.createDataFrame([("r", v) for v in ["b", "a", None, None, None]], "region string, m string")
    default = sorted(r.m for r in cleaning.impute_mode(df, "m", "region").collect())
    assert default == ["a", "a", "a", "a", "b"]
    counted = cleaning.impute_mode(df, "m", "region", count_nulls=True).collect()
    assert sorted(r.m or "" for r in counted) == ["", "", "", "a", "b"]


def test_drop_incomplete_drops_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert cleaning.drop_incomplete(df).count() == 1


def test_upper_limits_inclusive(spark):
    base = {"annual_inc": 1.0, "open_acc": 1, "total_acc": 1, "revol_util": 1.0, "revol_bal": 1.0}
    rows = [dict(base, dti=d) for d in (60.0, 60.25, None)]
    df = spark.createDataFrame(rows, "annual_inc double, open_acc int, total_acc int, revol_util double, "
                                     "revol_bal double, dti double")
    assert [r.dti for r in cleaning.filter_upper_bounds(df).collect()] == [60.0]


def test_correlation_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0, 1), (2.0, 2.0, 5.0, 2), (3.0, 3.0, 5.0, 3), (4.0, None, 5.0, 4)],
                               "x double, y double, z double, t int")
    r = {row.feature: row.correlation for row in profiling.target_correlations(df, "t", ["x", "y", "z"]).collect()}
    assert math.isclose(r["x"], 1.0) and math.isclose(r["y"], 1.0) and r["z"] is None


def test_target_encoding_example(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", 0), ("b", 1)], "purpose string, loan_describe_int int")
    enc = {r.purpose: r.encoded for r in features.fit_target_encoding(df, "purpose").collect()}
    assert math.isclose(enc["a"], 0.34375) and math.isclose(enc["b"], (1 + 0.1) / 1.2)
    assert math.isclose(enc[None], 0.5)


def test_cast_failures_law(spark, data_dir):
    from lendwise.plans import history
    rows = history.cast_failure_report(spark, f"{data_dir}/sf0.001").collect()
    assert all(0 <= r.n_failed <= r.n_present <= 800 for r in rows)
    assert {r.column_name: r.n_failed for r in rows}["int_rate"] >= 0
