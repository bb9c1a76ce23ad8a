from pyspark.sql import functions as F

from lendwise.operators import requests
from lendwise.plans import feed
from lendwise.sources import tables


def test_every_message_decoded_or_quarantined(spark, data_dir):
    for sf in ("sf0.001", "odd"):
        base = f"{data_dir}/{sf}"
        raw = tables.loan_requests(spark, base)
        good = requests.decode_requests(raw).select("msg_offset")
        bad = requests.quarantine_requests(raw).select("msg_offset")
        assert good.join(bad, "msg_offset").count() == 0
        assert good.count() + bad.count() == raw.count()


def test_decoding_matches_python_json(spark, data_dir):
    import json
    rows = tables.loan_requests(spark, f"{data_dir}/odd").collect()

    def expected(v):
        if v is None or len(v) == 0:
            return None
        try:
            obj = json.loads(bytes(v).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            return None
        if not isinstance(obj, dict):
            return None

        def integer(x):
            return x if isinstance(x, int) and not isinstance(x, bool) else None
        purpose = obj.get("purpose")
        return (integer(obj.get("id")), integer(obj.get("loan_amnt")), purpose if isinstance(purpose, str) else None)

    want = {r.msg_offset: expected(r.value) for r in rows}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r.msg_offset: (r.id, r.loan_amnt, r.purpose)
           for r in feed.decode_loan_requests(spark, f"{data_dir}/odd").collect()}
    assert got == want


def test_lookup_semantics(spark):
    loans = spark.createDataFrame([(7, "a"), (8, "b")], "id long, x string")
    ids = spark.createDataFrame([(1, 7), (2, 7), (3, 999999)], "msg_offset long, id long")
    assert [tuple(r) for r in requests.lookup_loans(loans, ids).collect()] == [(7, "a")]
    empty = ids.filter(F.lit(False))
    assert requests.lookup_loans(loans, empty).count() == 0


def test_published_json_decodes_back(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    pub = feed.publish_requests_json(spark, base)
    back = pub.select("msg_offset", F.from_json("value", "id long, loan_amnt long, purpose string").alias("s"))
    dec = feed.decode_loan_requests(spark, base).filter("id is not null and loan_amnt is not null "
                                                         "and purpose is not null")
    a = sorted((r.msg_offset, r.s.id, r.s.loan_amnt, r.s.purpose) for r in back.collect())
    b = sorted((r.msg_offset, r.id, r.loan_amnt, r.purpose) for r in dec.collect())
    assert a == b


def test_hot_ids_top_k(spark, data_dir):
    base = f"{data_dir}/odd"
    ids = feed.requested_loan_ids(spark, base).collect()
    from collections import Counter
    c = Counter(r.id for r in ids)
    want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.id, r.n_requests) for r in feed.hot_requested_loans(spark, base).orderBy("rank").collect()]
    assert got == want


def test_quarantine_reasons_by_day_sum_to_quarantine(spark, data_dir):
    base = f"{data_dir}/odd"
    per_day = feed.quarantine_reasons_by_day(spark, base).collect()
    q = feed.quarantine_malformed_requests(spark, base)
    assert sum(r.n_messages for r in per_day) == q.count()
    want = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    got = {}
    for r in per_day:
        got[r.reason] = got.get(r.reason, 0) + r.n_messages
    assert got == want
