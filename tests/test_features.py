from pyspark.sql import functions as F

from lendwise import domain
from lendwise.operators import features, models


def test_term_index_fitted_once(spark):
    fit = spark.createDataFrame([(" 36 months",), (" 36 months",), (" 60 months",)], "term string")
    model = features.fit_term_encoder(fit)
    apply = spark.createDataFrame([(" 36 months",), (" 60 months",), (None,), (" 48 months",)], "term string")
    got = [list(r[0]) for r in model.transform(apply).select(features.one_hot_array("term_onehot")).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    assert features.term_labels(model) == [" 36 months", " 60 months"]


def _loan(i, term, label=1):
    row = {c: float(i % 7 + k) for k, c in enumerate(domain.NUMERIC_FEATURES)}
    row.update(id=i, term=term, loan_describe_int=label)
    return row


def test_batch_independent_scoring(spark):
    rows = [_loan(i, " 36 months" if i % 3 else " 60 months", i % 2) for i in range(60)]
    ddl = ", ".join([f"{c} double" for c in domain.NUMERIC_FEATURES] + ["id long", "term string",
                                                                        "loan_describe_int int"])
    model = models.fit(spark.createDataFrame(rows, ddl), models.logistic_regression())
    target = rows[5]
    batches = [
        [target],
        [dict(r, id=1000 + r["id"], term=" 60 months") for r in rows[:10]] + [target],
        rows,
    ]
    p = [models.predict(model, spark.createDataFrame(b, ddl)).filter(F.col("id") == 5).collect()[0].p_good
         for b in batches]
    assert max(p) - min(p) < 1e-12


def test_hash_split_independent_of_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "id")
    a = {r.id: r.split for r in features.hash_split(df).collect()}
    b = {r.id: r.split for r in features.hash_split(df.repartition(7)).collect()}
    assert a == b
    t = sum(1 for v in a.values() if v == "test")
    assert abs(t - 0.2 * 5000) <= 4 * (0.16 * 5000) ** 0.5 + 1


def test_hash_sample_size_and_stability(spark):
    df = spark.range(20000)
    k = features.hash_sample(df).count()
    assert abs(k - 200) <= 4 * (0.0099 * 20000) ** 0.5 + 1
    assert sorted(r.id for r in features.hash_sample(df.repartition(3)).collect()) == \
        sorted(r.id for r in features.hash_sample(df).collect())


def test_unscorable_names_missing_in_slot_order(spark):
    row = _loan(1, " 36 months")
    row["dti"] = float("nan")
    row["last_fico_range_high"] = None
    ddl = ", ".join([f"{c} double" for c in domain.NUMERIC_FEATURES] + ["id long", "term string",
                                                                        "loan_describe_int int"])
    df = spark.createDataFrame([row, _loan(2, None)], ddl)
    out = features.unscorable(df).collect()
    assert [(r.id, list(r.missing)) for r in out] == [(1, ["last_fico_range_high", "dti"])]
    assert features.scorable(df).count() == 1


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), ("a", None)], "s string, t string")
    got = {r.column_name: r.n_distinct for r in features.distinct_value_counts(df, ["s", "t"]).collect()}
    assert got == {"s": 2, "t": 2}


def test_binary_encoding_skips_loans_with_a_null_flag(spark, data_dir):
    from lendwise.plans import served
    from lendwise.sources import tables
    base = f"{data_dir}/odd"
    loans = tables.served_loans(spark, base)
    complete = loans.dropna(subset=list(domain.FLAG_COLUMNS))
    codes = served.encode_binary_columns(spark, base)
    assert codes.count() == 3 * complete.count()
    assert codes.join(loans.filter(F.col("pymnt_plan").isNull()).select("id"), "id", "left_semi").count() == 0
    for c in domain.FLAG_COLUMNS:
        counts = {r[c]: r["count"] for r in loans.filter(F.col(c).isNotNull()).groupBy(c).count().collect()}
        zero = min(counts, key=lambda v: (-counts[v], v))
        got = {r.value: r.code for r in codes.filter(F.col("column_name") == c).select("value", "code").distinct().collect()}
        assert got[zero] == 0.0


def test_assembled_vectors_follow_the_one_hot(spark, data_dir):
    from lendwise.plans import served
    base = f"{data_dir}/odd"
    onehot = {r.id: list(r.onehot) for r in served.term_one_hot(spark, base).collect()}
    vectors = served.assemble_feature_vectors(spark, base).collect()
    assert vectors and all(len(r.features) == 14 for r in vectors)
    assert all(list(r.features[12:]) == onehot[r.id] for r in vectors)
