"""Business constants of the credit-scoring jobs.

Every list here is a value the jobs must reproduce exactly: the statuses that
mark an open or bad loan, the state-to-region grouping, the outlier limits and
the order of the model's inputs.
"""

from __future__ import annotations

# Loan statuses removed before labelling: the loan is still open, or the
# status is a known export glitch.  NULL statuses are removed too.
OPEN_STATUSES = ("Current", "Oct-2015")

# Loan statuses that label a loan bad (label 0); every other status is good (1).
BAD_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
)

GOOD_TEXT = "good loan"
BAD_TEXT = "bad loan"

# US state codes grouped into five regions (exact, upper-case codes).
REGION_STATES = {
    "west": ("CA", "OR", "UT", "WA", "CO", "NV", "AK", "MT", "HI", "WY", "ID"),
    "south west": ("AZ", "TX", "NM", "OK"),
    "south east": ("GA", "NC", "VA", "FL", "KY", "SC", "LA", "AL", "WV", "DC", "AR", "DE", "MS", "TN"),
    "mid west": ("IL", "MO", "MN", "OH", "WI", "KS", "MI", "SD", "IA", "NE", "IN", "ND"),
    "north east": ("CT", "NY", "PA", "NJ", "RI", "MA", "MD", "VT", "NH", "ME"),
}

# Employment-length text to years; '< 1 year' is half a year.
EMPLOYMENT_YEARS = {
    "< 1 year": 0.5,
    "1 year": 1.0,
    "2 years": 2.0,
    "3 years": 3.0,
    "4 years": 4.0,
    "5 years": 5.0,
    "6 years": 6.0,
    "7 years": 7.0,
    "8 years": 8.0,
    "9 years": 9.0,
    "10+ years": 10.0,
}

# Raw numeric text columns converted to double by the prepare job.
DOUBLE_COLUMNS = (
    "loan_amnt", "funded_amnt", "funded_amnt_inv", "int_rate", "installment", "annual_inc", "dti",
    "fico_range_low", "fico_range_high", "revol_bal", "revol_util", "tot_coll_amt", "tot_cur_bal",
    "total_rev_hi_lim", "avg_cur_bal", "bc_open_to_buy", "bc_util",
)

# Raw numeric text columns converted to int (through double, fraction dropped).
INT_COLUMNS = (
    "inq_last_6mths", "open_acc", "pub_rec", "total_acc", "acc_now_delinq", "acc_open_past_24mths",
    "mort_acc", "collections_12_mths_ex_med", "policy_code", "num_actv_rev_tl", "num_tl_op_past_12m",
    "mths_since_recent_inq", "delinq_2yrs", "last_fico_range_low", "last_fico_range_high",
    "pub_rec_bankruptcies",
)

# Repayment figures known only after issue: they reveal the outcome.
LEAKAGE_COLUMNS = (
    "out_prncp", "out_prncp_inv", "total_pymnt", "total_pymnt_inv", "total_rec_prncp", "total_rec_int",
    "total_rec_late_fee", "recoveries", "collection_recovery_fee", "last_pymnt_amnt",
)

# Free text and identifiers that carry no model signal.
IDENTIFIER_COLUMNS = ("emp_length", "emp_title", "url", "title", "zip_code")

KEY_COLUMN = "id"

# Share of NULLs above which a raw column is dropped.
SPARSE_THRESHOLD = 0.2

# Inclusive upper limits; a row above any of them (or NULL in one) is removed.
UPPER_LIMITS = {
    "annual_inc": 270000.0,
    "dti": 60.0,
    "open_acc": 50,
    "total_acc": 100,
    "revol_util": 120.0,
    "revol_bal": 270000.0,
}

# The twelve numeric model inputs in vector-slot order 0-11; slots 12-13 are
# the one-hot encoded term.
NUMERIC_FEATURES = (
    "last_fico_range_high", "last_fico_range_low", "int_rate", "fico_range_low", "acc_open_past_24mths",
    "dti", "num_tl_op_past_12m", "loan_amnt", "mort_acc", "avg_cur_bal", "bc_open_to_buy", "num_actv_rev_tl",
)
TERM_COLUMN = "term"
LABEL = "loan_describe_int"

# The curated (served) loan columns, in table order.
CURATED_COLUMNS = (
    "id", "region", "issue_d", "loan_describe_int",
    "last_fico_range_high", "last_fico_range_low", "int_rate", "fico_range_low", "acc_open_past_24mths",
    "dti", "num_tl_op_past_12m", "loan_amnt", "mort_acc", "avg_cur_bal", "bc_open_to_buy", "num_actv_rev_tl",
    "debt_settlement_flag", "term", "purpose", "hardship_flag", "pymnt_plan",
)

# Flag columns of the served loans that hold two values.
FLAG_COLUMNS = ("debt_settlement_flag", "hardship_flag", "pymnt_plan")

# Columns never offered for target encoding although they have many values.
MULTI_CATEGORY_EXCLUDED = (
    "issue_d", "loan_status", "addr_state", "earliest_cr_line", "last_pymnt_d", "last_credit_pull_d", "id",
)

# Target-encoding smoothing weight.
TARGET_ENCODING_ALPHA = 0.2

# Correlation shortlist: keep the top k, then remove near-duplicates.
TOP_NUMERIC_K = 15
TOP_NUMERIC_EXCLUDED = ("fico_range_high", "funded_amnt", "funded_amnt_inv", "num_rev_tl_bal_gt_0")
TOP_ENCODED_K = 6

# Last issue month of the training history; later months form the holdout.
HISTORY_CUTOFF = "2017-12-01"

# Length of one scoring run, and the lateness the scoring stream accepts.
RUN_SECONDS = 300
ACCEPTED_LATENESS = "30 minutes"

# Random split and sampling defaults.
SPLIT_WEIGHTS = (0.8, 0.2)
SEED = 42
SAMPLE_FRACTION = 0.01
SAMPLE_SIZE = 1000

# Folders of the serving table, by a hash of the loan id.
ID_BUCKETS = 256

REQUEST_TOPIC = "loan_requests"
