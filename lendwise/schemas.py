"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a job's plan independent of whatever a
file footer claims, and lets Catalyst prune columns before the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw loan export: every column but the id and the extraction time is text.
RAW_TEXT_COLUMNS = (
    "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate", "installment", "grade", "sub_grade",
    "emp_title", "emp_length", "home_ownership", "annual_inc", "verification_status", "issue_d",
    "loan_status", "pymnt_plan", "url", "purpose", "title", "desc", "zip_code", "addr_state", "dti",
    "delinq_2yrs", "earliest_cr_line", "fico_range_low", "fico_range_high", "inq_last_6mths",
    "mths_since_last_delinq", "mths_since_recent_inq", "open_acc", "pub_rec", "revol_bal", "revol_util",
    "total_acc", "initial_list_status", "out_prncp", "out_prncp_inv", "total_pymnt", "total_pymnt_inv",
    "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries", "collection_recovery_fee",
    "last_pymnt_d", "last_pymnt_amnt", "last_credit_pull_d", "last_fico_range_high", "last_fico_range_low",
    "collections_12_mths_ex_med", "policy_code", "application_type", "annual_inc_joint", "acc_now_delinq",
    "tot_coll_amt", "tot_cur_bal", "total_rev_hi_lim", "acc_open_past_24mths", "avg_cur_bal",
    "bc_open_to_buy", "bc_util", "mort_acc", "num_actv_rev_tl", "num_tl_op_past_12m",
    "pub_rec_bankruptcies", "hardship_flag", "disbursement_method", "debt_settlement_flag",
)

LOAN_HISTORY = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType(), False)]
)

_INT = T.IntegerType()
_DBL = T.DoubleType()
_STR = T.StringType()

SERVED_LOANS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("region", _STR),
    T.StructField("issue_d", T.DateType()),
    T.StructField("loan_describe_int", _INT),
    T.StructField("last_fico_range_high", _INT),
    T.StructField("last_fico_range_low", _INT),
    T.StructField("int_rate", _DBL),
    T.StructField("fico_range_low", _DBL),
    T.StructField("acc_open_past_24mths", _INT),
    T.StructField("dti", _DBL),
    T.StructField("num_tl_op_past_12m", _INT),
    T.StructField("loan_amnt", _DBL),
    T.StructField("mort_acc", _INT),
    T.StructField("avg_cur_bal", _DBL),
    T.StructField("bc_open_to_buy", _DBL),
    T.StructField("num_actv_rev_tl", _INT),
    T.StructField("debt_settlement_flag", _STR),
    T.StructField("term", _STR),
    T.StructField("purpose", _STR),
    T.StructField("hardship_flag", _STR),
    T.StructField("pymnt_plan", _STR),
])

LOAN_REQUESTS = T.StructType([
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_partition", _INT, False),
    T.StructField("topic", _STR, False),
    T.StructField("broker_ts", T.TimestampType(), False),
    T.StructField("value", T.BinaryType()),
])

SCORE_LOG = T.StructType([
    T.StructField("pred_id", T.LongType(), False),
    T.StructField("loan_data_id", _DBL),
    T.StructField("prediction", _STR),
    T.StructField("created_at", T.TimestampType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("feature", _STR, False),
    T.StructField("slot", _INT),
    T.StructField("weight", _DBL, False),
])

TABLES = {
    "loan_history": LOAN_HISTORY,
    "served_loans": SERVED_LOANS,
    "loan_requests": LOAN_REQUESTS,
    "score_log": SCORE_LOG,
    "model_weights": MODEL_WEIGHTS,
}

# Rows of the prediction table written by the scoring jobs.
PREDICTIONS = T.StructType([
    T.StructField("run_start", T.TimestampType(), False),
    T.StructField("loan_data_id", T.LongType(), False),
    T.StructField("p_good", _DBL),
    T.StructField("prediction", _INT),
    T.StructField("n_requests", T.LongType()),
])
