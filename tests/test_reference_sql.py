"""Queries with a reference SQL statement are compared with DuckDB on the small and odd tables."""

import math

import duckdb
import pytest

from lendwise.plans import feed, history, reporting, served

CASES = [
    (history.loan_status_counts, history.LOAN_STATUS_COUNTS_SQL),
    (history.bad_rate_by_region, history.BAD_RATE_BY_REGION_SQL),
    (history.bad_rate_by_issue_year, history.BAD_RATE_BY_ISSUE_YEAR_SQL),
    (history.ranked_status_counts, history.RANKED_STATUS_COUNTS_SQL),
    (history.label_balance, history.LABEL_BALANCE_SQL),
    (served.bad_rate_by_term_and_purpose, served.BAD_RATE_BY_TERM_AND_PURPOSE_SQL),
    (served.drop_incomplete_loans, served.DROP_INCOMPLETE_LOANS_SQL),
    (served.score_with_fixed_weights, served.SCORE_WITH_FIXED_WEIGHTS_SQL),
    (served.fixed_weight_auc, served.FIXED_WEIGHT_AUC_SQL),
    (reporting.scoring_kpis_by_region, reporting.SCORING_KPIS_BY_REGION_SQL),
    (reporting.scoring_kpis_by_purpose, reporting.SCORING_KPIS_BY_PURPOSE_SQL),
    (reporting.scoring_kpis_by_term, reporting.SCORING_KPIS_BY_TERM_SQL),
    (reporting.prediction_confusion_matrix, reporting.PREDICTION_CONFUSION_MATRIX_SQL),
    (history.column_null_fractions, history.COLUMN_NULL_FRACTIONS_SQL),
    (history.label_loan_outcome, history.LABEL_LOAN_OUTCOME_SQL),
    (history.map_state_region, history.MAP_STATE_REGION_SQL),
    (history.parse_employment_years, history.PARSE_EMPLOYMENT_YEARS_SQL),
    (history.parse_issue_month, history.PARSE_ISSUE_MONTH_SQL),
    (history.filter_outlier_limits, history.FILTER_OUTLIER_LIMITS_SQL),
    (history.cast_failure_report, history.CAST_FAILURE_REPORT_SQL),
    (reporting.dedupe_prediction_log, reporting.DEDUPE_PREDICTION_LOG_SQL),
    (reporting.latest_prediction_per_loan, reporting.LATEST_PREDICTION_PER_LOAN_SQL),
    (reporting.refresh_scored_loan_report, reporting.REFRESH_SCORED_LOAN_REPORT_SQL),
    (reporting.scoring_kpis_by_run, reporting.SCORING_KPIS_BY_RUN_SQL),
    (served.numeric_summary, served.NUMERIC_SUMMARY_SQL),
    (served.target_encode_purpose, served.TARGET_ENCODE_PURPOSE_SQL),
    (served.encode_binary_columns, served.ENCODE_BINARY_COLUMNS_SQL),
    (served.columns_by_type, served.COLUMNS_BY_TYPE_SQL),
    (history.drop_leakage_and_identifiers, history.DROP_LEAKAGE_AND_IDENTIFIERS_SQL),
    (feed.decode_loan_requests, feed.DECODE_LOAN_REQUESTS_SQL),
    (feed.quarantine_malformed_requests, feed.QUARANTINE_MALFORMED_REQUESTS_SQL),
    (feed.requested_loan_ids, feed.REQUESTED_LOAN_IDS_SQL),
    (feed.lookup_requested_loans, feed.LOOKUP_REQUESTED_LOANS_SQL),
    (feed.unknown_requested_ids, feed.UNKNOWN_REQUESTED_IDS_SQL),
    (feed.hot_requested_loans, feed.HOT_REQUESTED_LOANS_SQL),
    (feed.quarantine_reasons_by_day, feed.QUARANTINE_REASONS_BY_DAY_SQL),
    (served.term_one_hot, served.TERM_ONE_HOT_SQL),
    (served.assemble_feature_vectors, served.ASSEMBLE_FEATURE_VECTORS_SQL),
    (served.unscorable_served_loans, served.UNSCORABLE_SERVED_LOANS_SQL),
    (reporting.roc_auc_of_prediction_log, reporting.ROC_AUC_OF_PREDICTION_LOG_SQL),
    (history.sparse_column_pruning, history.SPARSE_COLUMN_PRUNING_SQL),
    (history.conform_numeric_text, history.CONFORM_NUMERIC_TEXT_SQL),
    (history.impute_last_payment_by_region, history.IMPUTE_LAST_PAYMENT_BY_REGION_SQL),
    (history.null_counts_after_conform, history.NULL_COUNTS_AFTER_CONFORM_SQL),
    (feed.publish_requests_json, feed.PUBLISH_REQUESTS_JSON_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ("loan_history", "served_loans", "loan_requests", "score_log", "model_weights"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    base, con = tables
    got = sorted((tuple(_norm(x) for x in r) for r in query(spark, base).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want


def test_stream_results_match_reference_sql(spark, tables):
    from lendwise.streaming import jobs
    base, con = tables
    for query, sql in [(jobs.score_request_runs, jobs.SCORE_REQUEST_RUNS_SQL),
                       (jobs.live_approval_by_region, jobs.LIVE_APPROVAL_BY_REGION_SQL),
                       (jobs.request_volume_by_window, jobs.REQUEST_VOLUME_BY_WINDOW_SQL),
                       (jobs.consume_new_requests, jobs.CONSUME_NEW_REQUESTS_SQL),
                       (jobs.scoring_rejects_by_run, jobs.SCORING_REJECTS_BY_RUN_SQL)]:
        got = sorted((tuple(_norm(x) for x in r) for r in query(spark, base).collect()), key=repr)
        want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
        assert got == want, query.__name__
