import datetime as dt

from pyspark.sql import functions as F

from lendwise.functions import messages, parsing


def one_col(spark, values, ddl="x string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_lenient_numbers(spark):
    vals = ["5.0", "5.9", "x", "13.99%", " 7 ", "-1", "3e9", None, "", "n/a", "NaN", "5d", "-5.9", ".5"]
    rows = one_col(spark, vals).select(
        parsing.lenient_double("x").alias("d"), parsing.lenient_int("x").alias("i")).collect()
    got = [(r["d"], r["i"]) for r in rows]
    assert got == [(5.0, 5), (5.9, 5), (None, None), (None, None), (7.0, 7), (-1.0, -1), (3e9, None),
                   (None, None), (None, None), (None, None), (None, None), (None, None), (-5.9, -5), (0.5, 0)]


def test_parse_month(spark):
    vals = ["Dec-2015", "Jan-2018", "2016-05", "Sept-2016", "", None, "Dec-15"]
    got = [r[0] for r in one_col(spark, vals).select(parsing.parse_month("x")).collect()]
    assert got == [dt.date(2015, 12, 1), dt.date(2018, 1, 1), None, None, None, None, None]


def test_employment_years(spark):
    vals = ["< 1 year", "1 year", "9 years", "10+ years", "n/a", None, "10 years", " 1 year"]
    rows = one_col(spark, vals).select(parsing.employment_years("x").alias("y"),
                                       parsing.employment_years_int("x").alias("i")).collect()
    assert [(r.y, r.i) for r in rows] == [(0.5, 0), (1.0, 1), (9.0, 9), (10.0, 10), (None, None), (None, None),
                                         (None, None), (None, None)]


def test_region_is_exact(spark):
    vals = ["CA", "ny", "PR", None, "DC", "TX", "ME", "ND"]
    got = [r[0] for r in one_col(spark, vals).select(parsing.region_of_state("x")).collect()]
    assert got == ["west", None, None, None, "south east", "south west", "north east", "mid west"]


def test_outcome_label(spark):
    vals = ["In Grace Period", "Something new", "CHARGED OFF", "Charged Off", "Fully Paid "]
    got = [r[0] for r in one_col(spark, vals).select(parsing.outcome_label("x")).collect()]
    assert got == [0, 1, 1, 0, 1]


def test_prediction_class_and_whole_ids(spark):
    df = spark.createDataFrame([("1.0", 3.0), ("0.0", 3.5), ("1", float("nan")), (None, None)],
                               "p string, i double")
    rows = df.select(parsing.prediction_class("p").alias("c"), parsing.whole_number_id("i").alias("i")).collect()
    assert [(r.c, r.i) for r in rows] == [(1, 3), (0, None), (None, None), (None, None)]


def test_message_reasons_and_members(spark):
    # Made-up message values covering each failure reason and member type.
    vals = [None, b"", b"\xff\xfe{\"id\": 1}", b"{oops", b"[{\"id\": 1}]", b"{\"id\": \"7\"}",
            b"{\"id\": 7.0, \"loan_amnt\": 5}", b"{\"purpose\": \"M\\u00e9dical\", \"id\": 0, \"x\": [1]}",
            b"{\"id\": 1} x", b"{\"id\": 1}, {\"id\": 2}", b"  {\"id\": 2}  ", b"{\"id\": 3, \"id\": 4}",
            b"{\"x\": {\"a\": 1, \"a\": 2}, \"id\": 5}", b"null", b"[{\"a\": 1, \"a\": 2}]", b"{\"id\": NaN}", b"{'id': 1}"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k int, value binary")
    p = df.withColumn("p", messages.parsed_value("value"))
    rows = p.select(messages.failure_reason("value", "p").alias("r"),
                    messages.integer_member("p", "id").alias("id"),
                    messages.integer_member("p", "loan_amnt").alias("amt"),
                    messages.string_member("p", "purpose").alias("purpose")).collect()
    assert [r.r for r in rows] == ["null_value", "empty", "bad_utf8", "bad_json", "not_object", None, None, None,
                                   "bad_json", "bad_json", None, None, None, "not_object", "not_object",
                                   "bad_json", "bad_json"]
    assert [(r.id, r.amt, r.purpose) for r in rows[5:8]] == [(None, None, None), (None, 5, None), (0, None, "Médical")]
    assert [r.id for r in rows[10:13]] == [2, 4, 5]


def test_request_json_round_trip(spark):
    # Made-up purposes with characters that need escaping.
    df = spark.createDataFrame([(1, 500, 'say "hi"\\ok'), (2, 7, "médical\n")], "id long, amt long, purpose string")
    out = df.select(messages.request_json("id", "amt", "purpose").alias("v"))
    texts = [r.v for r in out.collect()]
    assert texts[0] == '{"id":1,"loan_amnt":500,"purpose":"say \\"hi\\"\\\\ok"}'
    back = out.select(F.from_json("v", "id long, loan_amnt long, purpose string").alias("s")).select("s.*")
    assert [tuple(r) for r in back.collect()] == [(1, 500, 'say "hi"\\ok'), (2, 7, "médical\n")]


def test_text_after_a_json_value_is_rejected(spark):
    # Made-up message values; only the last three are one JSON value.
    values = ['{"id": 7}]', '{"id": 7}] junk', '{"id": 7} {"id": 8}', '{"id": 7}, 8', '{"id": 7}', ' {"id": 7} ', '[7]']
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    single = frame.select("i", messages.single_json_value(F.col("v")).alias("single")).orderBy("i").collect()
    assert [r.single for r in single] == [False] * 4 + [True] * 3
