import duckdb
import pytest
from pyspark.sql import functions as F

from lendwise import domain
from lendwise.plans import history, prepare
from lendwise.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def prepared(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    out = prepare.run_prepare(spark, tables.table_path(base, "loan_history"),
                              f"{spark.sparkContext.getCheckpointDir()}/prepare-{request.param}")
    return base, out


def test_stage_count_laws(prepared):
    _, out = prepared
    c = out.counts
    assert c["raw"] >= c["status_filtered"] >= c["complete"] >= c["curated"] >= c["curated_bad"]
    assert c["history"] + c["holdout"] <= c["curated"]


def test_curated_rows_are_complete_and_within_limits(spark, prepared):
    _, out = prepared
    cur = tables.read_parquet(spark, out.curated)
    assert tuple(cur.columns) == domain.CURATED_COLUMNS
    nulls = cur.select([F.count_if(F.col(c).isNull()).alias(c) for c in cur.columns if c != "issue_d"]).collect()[0]
    assert all(v == 0 for v in nulls)
    assert cur.filter((F.col("dti") > 60) | (F.col("dti") < -1e300)).count() == 0
    assert cur.count() == out.counts["curated"]


def test_split_is_disjoint_and_whole(spark, prepared):
    _, out = prepared
    cur = tables.read_parquet(spark, out.curated)
    h = tables.read_parquet(spark, out.history)
    o = tables.read_parquet(spark, out.holdout)
    assert h.count() + o.count() == cur.filter(F.col("issue_d").isNotNull()).count()
    assert h.filter(F.col("issue_d") > F.lit("2017-12-01").cast("date")).count() == 0
    assert o.filter(F.col("issue_d") <= F.lit("2017-12-01").cast("date")).count() == 0


def test_status_filtered_count_matches_sql(spark, prepared):
    base, out = prepared
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{base}/loan_history.parquet') "
                    "WHERE loan_status IS NOT NULL AND loan_status NOT IN ('Current', 'Oct-2015')").fetchone()[0]
    assert out.counts["status_filtered"] == n


def test_imputation_fills_with_group_statistic(spark, data_dir):
    base = f"{data_dir}/odd"
    filled = history.impute_last_payment_by_region(spark, base)
    raw = history.map_state_region(spark, base)
    assert filled.count() == history.label_loan_outcome(spark, base).count()
    nulls = filled.filter(F.col("last_pymnt_d").isNull() & F.col("region").isNotNull()).count()
    assert nulls == 0
    assert raw.count() >= filled.count()


def test_correlation_round_trip(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    a = {r.feature: r.correlation for r in history.target_correlations(spark, base).collect()}
    b = {r.feature: r.correlation for r in history.correlation_report_round_trip(spark, base).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) <= 1e-12


def test_csv_report_keeps_awkward_names(spark, scratch):
    # Made-up feature names containing a comma and quotes.
    df = spark.createDataFrame([('a,b', 0.5), ('say "x"', None)], history.CORRELATION_REPORT_SCHEMA)
    tables.write_csv(df.coalesce(1), scratch)
    back = tables.read_csv(spark, scratch, history.CORRELATION_REPORT_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == [('a,b', 0.5), ('say "x"', None)]


def test_sample_fixed_size_is_reproducible(spark, data_dir):
    base = f"{data_dir}/odd"
    a = history.sample_loans_fixed_size(spark, base).collect()
    b = history.sample_loans_fixed_size(spark, base).collect()
    assert len(a) == 1000 and len({(r.id, r.extracted_at) for r in a}) == 1000
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_stored_rule_is_reused(spark, prepared):
    base, out = prepared
    rule = prepare.SparseRule.from_frame(tables.read_parquet(spark, out.sparse_rule))
    again = prepare.run_prepare(spark, tables.table_path(base, "loan_history"),
                                f"{out.curated}-again", rule=rule)
    a = sorted(map(tuple, tables.read_parquet(spark, out.curated).collect()), key=repr)
    b = sorted(map(tuple, tables.read_parquet(spark, again.curated).collect()), key=repr)
    assert a == b


def test_counts_of_many_columns_come_from_small_aggregations(spark, monkeypatch):
    names = [f"c{i}" for i in range(40)]
    values = [[None if row < i % 5 else "x" for i in range(40)] for row in range(4)]  # made up: 0 to 4 NULLs a column
    rows = spark.createDataFrame([("Fully Paid", *v) for v in values] + [("Current", *[None] * 40)],
                                 ", ".join(f"{c} string" for c in ["loan_status", *names]))
    sizes, agg = [], type(rows).agg
    monkeypatch.setattr(type(rows), "agg", lambda self, *counts: (sizes.append(len(counts)), agg(self, *counts))[1])
    rule = prepare.fit_sparse_rule(rows)
    assert (rule.raw_rows, rule.filtered_rows) == (5, 4)
    assert rule.fractions == {"loan_status": 0.0} | {c: i % 5 / 4 for i, c in enumerate(names)}
    assert sum(sizes) == 43 and max(sizes) <= 16
