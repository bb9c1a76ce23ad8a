import math

from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.operators import features, models, predictions
from lendwise.plans import served, training
from lendwise.sources import tables


def _auc_ok(spark, scored):
    row = predictions.exact_auc(spark, scored, "p_good").collect()[0]
    return row.auc


def test_logistic_regression_quality(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    out = training.train_logistic_regression(spark, base)
    rows = out.collect()
    assert all(0.0 <= r.p_good <= 1.0 and r.prediction == (1 if r.p_good > 0.5 else 0) for r in rows)
    assert {r.prediction for r in rows} == {0, 1}
    assert _auc_ok(spark, out) >= 0.85


def test_trees_quality(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for fn in (training.train_decision_tree, training.train_random_forest):
        out = fn(spark, base)
        assert _auc_ok(spark, out) >= 0.85
        assert {r.prediction for r in out.collect()} == {0, 1}


def test_save_and_reload_predicts_the_same(spark, data_dir):
    rows = training.save_and_reload_model(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(abs(r.p_good_before - r.p_good_after) <= 1e-12 for r in rows)


def test_fixed_weights_match_python(spark, data_dir):
    base = f"{data_dir}/odd"
    weights = {r.feature: r.weight for r in tables.model_weights(spark, base).collect()}
    loans = {r.id: r for r in tables.served_loans(spark, base).collect()}
    got = {r.id: r.p_good for r in served.score_with_fixed_weights(spark, base).collect()}
    numeric = [f for f in weights if f != "intercept" and not f.startswith("term=")]
    for i, loan in loans.items():
        vals = [loan[f] for f in numeric]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            assert i not in got
            continue
        z = weights["intercept"] + sum(weights[f] * float(loan[f]) for f in numeric)
        z += weights.get(f"term={loan.term}", 0.0) if loan.term is not None else 0.0
        assert abs(got[i] - 1 / (1 + math.exp(-z))) < 1e-12


def test_deployed_model_coefficients(spark, data_dir):
    rows = training.train_deployed_model(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 15
    by = {r.feature: r for r in rows}
    assert by["intercept"].slot is None and by["last_fico_range_high"].slot == 0
    assert by["last_fico_range_high"].weight > 0
    terms = sorted((r.slot, r.feature) for r in rows if r.feature.startswith("term="))
    assert [s for s, _ in terms] == [12, 13]


def test_holdout_scores(spark, data_dir):
    out = training.score_holdout_loans(spark, f"{data_dir}/sf0.01")
    rows = out.collect()
    assert {r.prediction for r in rows} == {0, 1}
    assert _auc_ok(spark, out) >= 0.75
    assert len(rows) == out.filter(F.lit(True)).count()


def test_coefficients_reproduce_model_probabilities(spark, data_dir, scratch):
    from lendwise.functions import scoring
    from lendwise.operators import models
    from lendwise.plans import prepare
    base = f"{data_dir}/sf0.001"
    out = prepare.run_prepare(spark, tables.table_path(base, "loan_history"), scratch)
    history = tables.read_parquet(spark, out.history)
    model = training.fit_deployed_model(history)
    weights = scoring.LinearWeights.from_rows(models.logistic_coefficients(spark, model).collect())
    by_model = {r.id: r.p_good for r in models.predict(model, history).collect()}
    by_weights = {r.id: r.p_good for r in served.score_with_weights(history, weights).collect()}
    assert by_model.keys() == by_weights.keys()
    assert max(abs(by_model[i] - by_weights[i]) for i in by_model) < 1e-9


def test_compared_models_share_one_encoding(spark, data_dir, monkeypatch):
    train, test = tables.served_loans(spark, f"{data_dir}/sf0.001"), tables.served_loans(spark, f"{data_dir}/sf0.01")
    train, test = (part.filter(F.col(domain.LABEL).isNotNull()) for part in (train, test))
    fits, stages = [], features.feature_stages
    monkeypatch.setattr(features, "feature_stages", lambda *args: fits.append(args) or stages(*args))
    areas = dict(training.compare_models(train, test, fitted := {}, ("logistic_regression", "decision_tree")))
    assert len(fits) == 1
    for name, model in fitted.items():  # the models still take plain loans
        assert math.isclose(models.roc_auc(models.predict(model, test, keep=(domain.LABEL,))), areas[name])


def test_setting_for_many_columns_ends_with_its_block(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with session.many_columns(spark):
        assert spark.conf.get(name) == "8000"
    assert spark.conf.get(name) == before
