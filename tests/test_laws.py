"""Approximate and random queries checked against their stated error bounds with brute force."""

import math
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from lendwise.operators import requests
from lendwise.plans import feed, history, served
from lendwise.sources import tables


def test_median_fill_within_rank_tolerance(spark, data_dir):
    base = f"{data_dir}/odd"
    regional = history._regional(spark, base).select("id", "extracted_at", "region", "emp_length_int")
    values = defaultdict(list)
    for r in regional.collect():
        if r.region is not None and r.emp_length_int is not None:
            values[r.region].append(r.emp_length_int)
    filled = history.impute_employment_by_region(spark, base).collect()
    before = {(r.id, r.extracted_at): r.emp_length_int for r in regional.collect()}
    for r in filled:
        old = before[(r.id, r.extracted_at)]
        if old is not None:
            assert r.emp_length_int == old
        elif r.region is None or not values[r.region]:
            assert r.emp_length_int is None
        else:
            vals = sorted(values[r.region])
            n = len(vals)
            m = next(v for v in vals if sum(1 for x in vals if x <= v) >= n / 2)
            rank_lo = sum(1 for x in vals if x < r.emp_length_int) + 1
            rank_hi = sum(1 for x in vals if x <= r.emp_length_int)
            m_rank = sum(1 for x in vals if x <= m)
            assert rank_lo - 0.0001 * n <= m_rank <= rank_hi + 0.0001 * n + 1


def test_mode_fill_is_exact(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = history._regional(spark, base).select("id", "extracted_at", "region", "last_pymnt_d").collect()
    counts = defaultdict(Counter)
    for r in rows:
        if r.region is not None and r.last_pymnt_d is not None:
            counts[r.region][r.last_pymnt_d] += 1
    mode = {g: min(c, key=lambda v: (-c[v], v.encode("utf-8"))) for g, c in counts.items()}
    got = {(r.id, r.extracted_at, r.last_pymnt_d) for r in history.impute_last_payment_by_region(spark, base).collect()}
    want = set()
    for r in rows:
        v = r.last_pymnt_d if r.last_pymnt_d is not None or r.region is None else mode.get(r.region)
        want.add((r.id, r.extracted_at, v))
    assert got == want


def test_quantiles_within_rank_bounds(spark, data_dir):
    base = f"{data_dir}/odd"
    p = sorted(r.p_good for r in served.score_with_fixed_weights(spark, base).collect())
    n = len(p)
    prev = -1.0
    for r in served.p_good_quantiles(spark, base).orderBy("q").collect():
        assert r.value >= prev
        prev = r.value
        lo = p.index(r.value) + 1
        hi = n - p[::-1].index(r.value)
        target = math.ceil(r.q * n)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n

    amounts = defaultdict(list)
    for r in feed.decode_loan_requests(spark, base).filter("loan_amnt is not null").collect():
        amounts[r.purpose].append(r.loan_amnt)
    for r in feed.requested_amount_quantiles(spark, base).collect():
        vals = sorted(amounts[r.purpose])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            target = math.ceil(q * len(vals))
            assert lo - 0.001 * len(vals) - 1 <= target <= hi + 0.001 * len(vals) + 1


def test_distinct_estimate_within_fifteen_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    ids = requests.request_ids(requests.decode_requests(tables.loan_requests(spark, base)))
    exact = {r.day: r.n for r in
             ids.groupBy(requests.utc_day("broker_ts").alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    est = {r.day: r.approx_distinct_ids for r in feed.approx_distinct_requested_loans(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.15 * exact[d] for d in exact)


def test_split_and_sample_sizes(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    split = served.random_train_test_split(spark, base)
    n = split.count()
    t = split.filter(F.col("split") == "test").count()
    assert abs(t - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    k = served.sample_loans_fraction(spark, base).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_status_counts_sum_to_rows(spark, data_dir):
    base = f"{data_dir}/odd"
    total = duckdb.connect().execute(f"SELECT count(*) FROM read_parquet('{base}/loan_history.parquet')").fetchone()[0]
    assert sum(r.n_rows for r in history.loan_status_counts(spark, base).collect()) == total
