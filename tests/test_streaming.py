from pyspark.sql import functions as F

from lendwise.operators import requests
from lendwise.sources import tables
from lendwise.streaming import jobs
from lendwise.streaming.monitoring import FeedConsumer
from lendwise.streaming.scoring import RequestScoringJob


def _batch_expectation(spark, base):
    """Brute-force batch version of the scoring job, from the library's batch operators."""
    from lendwise.plans import served
    from lendwise.functions import scoring
    ids = requests.request_ids(requests.decode_requests(tables.loan_requests(spark, base)))
    per_run = ids.groupBy(requests.run_start("broker_ts").alias("run_start"), F.col("id").alias("loan_data_id")) \
        .agg(F.count(F.lit(1)).alias("n_requests"))
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    scored = served.score_with_weights(tables.served_loans(spark, base), weights)
    return {(r.run_start, r.loan_data_id): (round(r.p_good, 12), r.prediction, r.n_requests)
            for r in per_run.join(scored.withColumnRenamed("id", "loan_data_id"), "loan_data_id").collect()}


def _as_dict(df):
    return {(r.run_start, r.loan_data_id): (round(r.p_good, 12), r.prediction, r.n_requests) for r in df.collect()}


def test_stream_equals_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    assert _as_dict(jobs.score_request_runs(spark, base)) == _batch_expectation(spark, base)


def test_resume_and_replay_give_one_uninterrupted_result(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    feed_rows = tables.loan_requests(spark, base)
    offsets = sorted(r.msg_offset for r in feed_rows.select("msg_offset").collect())
    cuts = [offsets[len(offsets) // 3], offsets[2 * len(offsets) // 3]]
    slices = [feed_rows.filter(F.col("msg_offset") < cuts[0]),
              feed_rows.filter((F.col("msg_offset") >= cuts[0]) & (F.col("msg_offset") < cuts[1])),
              feed_rows.filter(F.col("msg_offset") >= cuts[1])]
    feed_dir, out_dir, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    job = None
    for i, part in enumerate(slices):
        part.write.mode("append").parquet(feed_dir)
        job = jobs.run_scoring_stream(spark, base, feed_dir, out_dir, ckpt)
        if i == 1:
            job.process_batch(part, 1)
    # An invocation with nothing new changes nothing.
    job = jobs.run_scoring_stream(spark, base, feed_dir, out_dir, ckpt)
    assert _as_dict(job.final_predictions()) == _batch_expectation(spark, base)


def test_consumer_delivers_each_message_once(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    rows = tables.loan_requests(spark, base)
    half = sorted(r.msg_offset for r in rows.select("msg_offset").collect())[len(rows.collect()) // 2]
    feed_dir = f"{scratch}/feed"
    consumer = FeedConsumer(spark, f"{scratch}/out")
    from lendwise.sources import feed
    for part in (rows.filter(F.col("msg_offset") < half), rows.filter(F.col("msg_offset") >= half)):
        part.write.mode("append").parquet(feed_dir)
        for _ in range(2):
            consumer.start(feed.stream_parquet_feed(spark, feed_dir), f"{scratch}/ckpt").awaitTermination()
    got = [r.msg_offset for r in consumer.consumed().collect()]
    assert sorted(got) == sorted(r.msg_offset for r in rows.collect())


def test_volume_windows(spark, data_dir):
    base = f"{data_dir}/odd"
    out = {r.window_start: r for r in jobs.request_volume_by_window(spark, base).collect()}
    raw = tables.loan_requests(spark, base)
    assert sum(r.n_messages for r in out.values()) == raw.count()
    ids = requests.request_ids(requests.decode_requests(raw))
    assert sum(r.n_usable for r in out.values()) == ids.count()
    bad = requests.quarantine_requests(raw).count()
    assert sum(r.n_malformed for r in out.values()) == bad
    per = ids.groupBy(requests.run_start("broker_ts").alias("w")).agg(F.count_distinct("id").alias("d")).collect()
    assert {r.w: r.d for r in per} == {k: v.n_distinct_ids for k, v in out.items() if v.n_usable > 0}


def test_rejects_are_requested_unscorable_loans(spark, data_dir):
    from lendwise.operators import features
    base = f"{data_dir}/odd"
    got = {(r.run_start, r.loan_data_id): (list(r.missing), r.n_requests)
           for r in jobs.scoring_rejects_by_run(spark, base).collect()}
    ids = requests.request_ids(requests.decode_requests(tables.loan_requests(spark, base)))
    per_run = ids.groupBy(requests.run_start("broker_ts").alias("run_start"), F.col("id").alias("loan_data_id")) \
        .agg(F.count(F.lit(1)).alias("n_requests"))
    bad = features.unscorable(tables.served_loans(spark, base)).withColumnRenamed("id", "loan_data_id")
    want = {(r.run_start, r.loan_data_id): (list(r.missing), r.n_requests)
            for r in per_run.join(bad, "loan_data_id").collect()}
    assert got == want and got


def test_feed_without_usable_requests(spark, data_dir, scratch):
    import datetime as dt
    from lendwise import schemas
    # Made-up broken messages: nothing in this feed can be scored.
    ts = dt.datetime(2026, 3, 2, 0, 1)
    rows = [(1, 0, "loan_requests", ts, None), (2, 0, "loan_requests", ts, b"{oops"),
            (3, 0, "loan_requests", ts, b'{"loan_amnt": 5}')]
    spark.createDataFrame(rows, schemas.LOAN_REQUESTS).write.parquet(f"{scratch}/feed")
    job = jobs.run_scoring_stream(spark, f"{data_dir}/sf0.001", f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt")
    assert job.final_predictions().count() == 0
    assert job.live_approval_by_region().count() == 0
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2


def test_later_batch_replaces_only_the_runs_it_touches(spark, data_dir, scratch):
    import datetime as dt
    from lendwise import schemas
    from lendwise.functions import scoring
    # Made-up loans and requests: loan 2 lacks an input at first, loan 3 is added after the first batch.
    good = tables.served_loans(spark, f"{data_dir}/sf0.001").dropna().limit(1)
    loan = {n: good.withColumn("id", F.lit(n).cast("long")) for n in (1, 2, 3)}
    broken = loan[2].withColumn("dti", F.lit(None).cast("double"))
    served = [loan[1].unionByName(broken)]
    table = tables.model_weights(spark, f"{data_dir}/sf0.001")
    flat = scoring.LinearWeights.from_table(table.withColumn("weight", F.lit(0.0)))
    job = RequestScoringJob(spark, lambda: served[0], scoring.LinearWeights.from_table(table), f"{scratch}/out")

    def batch(number, *requests_at):
        rows = [(100 * number + i, 0, "loan_requests", dt.datetime(2026, 3, 2, 0, minute), b'{"id": %d}' % n)
                for i, (minute, n) in enumerate(requests_at)]
        job.process_batch(spark.createDataFrame(rows, schemas.LOAN_REQUESTS), number)
        return {(r.run_start.minute, r.loan_data_id): r.p_good for r in job.predictions().collect()}

    first = batch(0, (1, 1), (6, 1), (6, 2))
    assert set(first) == {(0, 1), (5, 1)}
    assert [(r.run_start.minute, r.loan_data_id, r.missing) for r in job.rejects().collect()] == [(5, 2, ["dti"])]
    job.weights, served[0] = flat, loan[1].unionByName(loan[2]).unionByName(loan[3])
    second = batch(1, (7, 3))
    assert second == {(0, 1): first[0, 1], (5, 1): 0.5, (5, 2): 0.5, (5, 3): 0.5}
    assert first[0, 1] != 0.5 and job.rejects().count() == 0
    assert batch(1, (7, 3)) == second
