from lendwise.__main__ import main
from lendwise.sources import tables


def test_prepare_train_score_report(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    out = main(["prepare", "--raw", tables.table_path(base, "loan_history"), "--out", f"{scratch}/prepare"])
    assert out["counts"]["curated"] == spark.read.parquet(out["curated"]).count()
    # A second run with stored rules learns nothing and curates the same loans.
    for number in (1, 2):
        again = main(["prepare", "--raw", tables.table_path(base, "loan_history"), "--out", f"{scratch}/again-{number}",
                      "--rules", f"{scratch}/rules"])
        assert again["counts"] == out["counts"]
    trained = main(["train", "--history", out["history"], "--model", f"{scratch}/model",
                    "--weights", f"{scratch}/model_weights.parquet"])
    assert len(trained["coefficients"]) == 15
    assert spark.read.parquet(trained["weights"]).count() == 15
    scored = main(["score", "--tables", base, "--feed", tables.table_path(base, "loan_requests"),
                   "--out", f"{scratch}/scoring"])
    assert spark.read.parquet(scored["report"]).count() > 0
    report = main(["report", "--tables", base, "--out", f"{scratch}/report"])
    assert spark.read.parquet(report["report"]).count() > 0
