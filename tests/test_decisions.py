"""Status periods, outages, reasons, quality, model changes and calibration against SQL and plain Python."""

import datetime as dt
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from lendwise import domain
from lendwise.functions import scoring
from lendwise.plans import decisions, outages, served, statuses
from lendwise.sources import tables
from lendwise.sources.versions import VersionStore


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_and_outages_match_reference_sql(spark, data_dir, folder):
    con = duckdb.connect()
    for name in ("loan_history", "loan_requests", "run_output"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{name}.parquet')")
    for query, sql in [(statuses.maintain_status_history, statuses.MAINTAIN_STATUS_HISTORY_SQL),
                       (outages.detect_scoring_outages, outages.DETECT_SCORING_OUTAGES_SQL)]:
        got = sorted(map(tuple, query(spark, f"{data_dir}/{folder}").collect()), key=repr)
        assert got == sorted(con.execute(sql).fetchall(), key=repr) and got


def test_exports_in_any_order_give_the_same_periods(spark, scratch):
    pick = random.Random(3)
    day = dt.datetime(2020, 1, 1)
    rows = [(loan, pick.choice(["Current", "Late", None]), day + dt.timedelta(days=n)) for loan in range(5) for n in range(12)]
    found = []
    for run in range(2):
        pick.shuffle(rows)
        store = VersionStore(spark, f"{scratch}/{run}")
        for part in (rows[:25], rows[20:], rows[:5]):
            statuses.merge_exports(spark, store, spark.createDataFrame(part, "id long, loan_status string, extracted_at timestamp"))
        found.append(sorted(map(str, statuses.read_periods(spark, store).collect())))
    assert found[0] == found[1]
    periods = statuses.read_periods(spark, store)
    assert periods.filter("valid_to is null").count() == 5
    assert periods.agg(F.sum(F.size("seen"))).first()[0] == 60


def test_reasons_sum_to_the_distance_from_the_mean_score(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    rows = decisions.explain_declined_requests(spark, base).collect()
    scored = served.score_with_fixed_weights(spark, base).collect()
    z = {r.id: math.log(r.p_good / (1 - r.p_good)) for r in scored if 0 < r.p_good < 1}
    mean = served.features.scorable(tables.served_loans(spark, base)).agg(F.avg(weights.margin())).first()[0]
    loans = {}
    for r in rows:
        loans.setdefault(r.loan_data_id, []).append(r)
    assert loans
    for loan, reasons in loans.items():
        reasons.sort(key=lambda r: r.position)
        assert [r.position for r in reasons] == list(range(1, 14))
        assert reasons == sorted(reasons, key=lambda r: (round(r.contribution, 9), r.feature))
        assert sum(r.contribution for r in reasons) == pytest.approx(z[loan] - mean, abs=1e-6)


def test_daily_quality_counts_every_pair(spark):
    pick = random.Random(8)
    rows = [(dt.datetime(2026, 3, 2 + pick.randint(0, 1), 12), round(pick.random(), 1), pick.choice([0, 1, None])) for _ in range(200)]
    rows.append((dt.datetime(2026, 3, 9), 0.2, 0))
    report = spark.createDataFrame(rows, f"run_start timestamp, p_good double, {domain.LABEL} int")
    found = decisions.daily_quality(report.withColumn("prediction", scoring.approve("p_good"))).collect()
    assert len(found) == 3
    for row in found:
        good, bad = ([p for t, p, y in rows if t.date() == row.day and y == label] for label in (1, 0))
        approved = sum(p > 0.5 for p in good + bad)
        won = sum((a > b) + (a == b) / 2 for a in good for b in bad)
        hits = sum(p > 0.5 for p in good)
        assert (row.n_good, row.n_bad) == (len(good), len(bad))
        assert row.auc == (pytest.approx(won / len(good) / len(bad)) if good else None)
        assert row.precision == (pytest.approx(hits / approved) if approved else None)
        assert row.recall == (pytest.approx(hits / len(good)) if good else None)


def test_decision_changes(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    loans = tables.served_loans(spark, base)
    current = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    harsher = scoring.LinearWeights(current.intercept - 1, current.numeric, current.term)
    asked = loans.select("id", F.lit(2).cast("long").alias("n_requests"))
    rows = decisions.compare_decisions(loans, asked, current, harsher).collect()
    assert {r.decision_change for r in rows} == {"declined", "none"}
    assert all((r.decision_change == "declined") == (r.current_p_good > 0.5 >= r.candidate_p_good) for r in rows)


def test_calibration_pools_neighbours_that_fall(spark):
    pick = random.Random(6)
    rows = [(round(pick.random(), 2), pick.randint(0, 1)) for _ in range(300)]
    model = decisions.fit_calibration(spark.createDataFrame(rows, f"p_good double, {domain.LABEL} int"))
    blocks = []  # sum, rows, scores
    for p in sorted({p for p, _ in rows}):
        labels = [y for q, y in rows if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    for total, n, scores in blocks:
        assert [model.predict(p) for p in scores] == pytest.approx([total / n] * len(scores))
    assert decisions.fit_calibration(spark.createDataFrame([], f"p_good double, {domain.LABEL} int")) is None
