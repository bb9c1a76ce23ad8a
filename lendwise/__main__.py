"""Command-line entry: run the jobs with ``python -m lendwise`` (or pass this file to ``spark-submit``).

    python -m lendwise prepare --raw /data/loan_history.parquet --out /shared/prepare
    python -m lendwise train   --history /shared/prepare/history --model /shared/models/deployed \
                               --weights /data/model_weights.parquet
    python -m lendwise score   --tables /data --feed /data/feed --out /shared/scoring --interval "5 minutes"
    python -m lendwise report  --tables /data --out /shared/report

The session comes from the environment (``spark-submit`` sets the master);
without one a local session with the recommended settings is created.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from lendwise import session
    return session.build_session()


def _prepare(args, spark) -> dict:
    from lendwise import schemas
    from lendwise.plans import later, prepare
    from lendwise.sources import tables
    from lendwise.sources.versions import VersionStore
    raw = tables.read_parquet(spark, args.raw, schemas.LOAN_HISTORY)
    store = VersionStore(spark, args.rules) if args.rules else None
    stored = store is not None and store.current() is not None
    rule = later.Preparation.load(spark, store).rule if stored else prepare.fit_rules(raw)
    out = prepare.run_prepare(spark, raw, args.out, rule)
    if store is not None and not stored:
        later.with_encodings(spark, rule, out).save(spark, store)
    return {"counts": out.counts, "curated": out.curated, "history": out.history, "holdout": out.holdout}


def _train(args, spark) -> dict:
    from lendwise.operators import models
    from lendwise.plans import training
    model = training.fit_deployed_model(spark.read.parquet(args.history))
    models.save(model, args.model)
    table = models.logistic_coefficients(spark, models.load(args.model))
    if args.weights:
        # The coefficient table the scoring stream reads (its probabilities equal the model's).
        table.coalesce(1).write.mode("overwrite").parquet(args.weights)
    return {"model": args.model, "weights": args.weights,
            "coefficients": {r.feature: r.weight for r in table.collect()}}


def _score(args, spark) -> dict:
    from lendwise.sources import feed
    from lendwise.streaming import jobs
    job = jobs.scoring_job(spark, args.tables, args.out)
    if args.kafka:
        stream = feed.stream_kafka_feed(spark, args.kafka, args.topic)
    else:
        stream = feed.stream_parquet_feed(spark, args.feed, args.max_files)
    trigger = {"processingTime": args.interval} if args.interval else {"availableNow": True}
    query = job.start(stream, args.checkpoint or f"{args.out.rstrip('/')}/_checkpoint", trigger)
    query.awaitTermination()
    return {"report": job.paths.report, "rejects": job.paths.rejects, "quarantine": job.paths.quarantine}


def _report(args, spark) -> dict:
    from lendwise.plans import reporting
    from lendwise.sources import tables
    reporting.refresh_report(tables.score_log(spark, args.tables), tables.served_loans(spark, args.tables), args.out)
    return {"report": args.out}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lendwise", description="Loan-risk jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    a = sub.add_parser("prepare", help="clean, label and curate the raw loan export")
    a.add_argument("--raw", required=True, help="raw loan export (Parquet)")
    a.add_argument("--out", required=True, help="folder for the published tables")
    a.add_argument("--rules", help="store of fitted rules and encodings: used if it holds any, else filled by this run")
    a.set_defaults(run=_prepare)

    a = sub.add_parser("train", help="fit and save the deployed logistic model with its encoders")
    a.add_argument("--history", required=True, help="curated history table")
    a.add_argument("--model", required=True, help="model folder to write")
    a.add_argument("--weights", help="also write the coefficients as the model_weights table the scorer reads")
    a.set_defaults(run=_train)

    a = sub.add_parser("score", help="score loan requests from a feed, resuming from a checkpoint")
    a.add_argument("--tables", required=True, help="folder holding served_loans and model_weights")
    a.add_argument("--feed", help="Parquet feed folder (or file)")
    a.add_argument("--kafka", help="Kafka bootstrap servers; read the topic instead of files")
    a.add_argument("--topic", default="loan_requests")
    a.add_argument("--out", required=True, help="folder for report, rejects, quarantine and the request log")
    a.add_argument("--checkpoint", help="stream checkpoint folder (default: <out>/_checkpoint)")
    a.add_argument("--interval", help="processing-time trigger such as '5 minutes'; omit to process what is there and stop")
    a.add_argument("--max-files", type=int, default=None, help="feed files per micro-batch")
    a.set_defaults(run=_score)

    a = sub.add_parser("report", help="rebuild the scored-loan report from the prediction log")
    a.add_argument("--tables", required=True, help="folder holding score_log and served_loans")
    a.add_argument("--out", required=True, help="report table to overwrite")
    a.set_defaults(run=_report)
    return p


def main(argv: list[str] | None = None) -> dict:
    args = parser().parse_args(argv)
    if args.command == "score" and not (args.feed or args.kafka):
        parser().error("score needs --feed or --kafka")
    result = args.run(args, _session())
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
