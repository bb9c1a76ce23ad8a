"""Queries over the raw loan export: validation, cleaning steps and outcome profiles.

Each public function takes ``(spark, base)`` where ``base`` is the folder
holding the tables, and returns a DataFrame.  Functions that publish tables
write them to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import domain, schemas, session
from lendwise.functions import hashing, parsing
from lendwise.operators import cleaning, features, profiling
from lendwise.plans import prepare
from lendwise.sources import tables
from lendwise.sources.versions import fitted_once


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return tables.loan_history(spark, base)


def _finished(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.exclude_open_statuses(_raw(spark, base))


# --- cleaning steps -----------------------------------------------------------------------------

def column_null_fractions(spark: SparkSession, base: str) -> DataFrame:
    """Share of NULLs in every raw column over the finished loans (one pass)."""
    return cleaning.null_fractions(_finished(spark, base))


def sparse_column_pruning(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """The 20% NULL rule: per column its NULL share and whether it is kept.

    The rule is fitted once and stored at ``store_path``; later runs given that path read it
    from there, whatever their loans.
    """
    return fitted_once(spark, store_path or session.work_path(spark, "sparse_rule"),
                       lambda: prepare.fit_sparse_rule(_raw(spark, base)).to_frame(spark).coalesce(1))


def label_loan_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Good (1) / bad (0) label and its text for every finished loan row."""
    labelled = cleaning.label_outcome(_finished(spark, base))
    return labelled.select("id", "extracted_at", "loan_status", domain.LABEL, "loan_describe")


def parse_employment_years(spark: SparkSession, base: str) -> DataFrame:
    """Employment-length text to years, and to the stored whole number."""
    years = parsing.employment_years("emp_length")
    return _raw(spark, base).select(
        "id", "extracted_at", "emp_length", years.alias("emp_years"), years.cast("int").alias("emp_length_int"))


def map_state_region(spark: SparkSession, base: str) -> DataFrame:
    """State code to one of five regions; unknown or lower-case codes give NULL."""
    return _raw(spark, base).select("id", "extracted_at", "addr_state",
                                    parsing.region_of_state("addr_state").alias("region"))


def conform_numeric_text(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric text column converted leniently; junk becomes NULL."""
    conv = cleaning.conform(_raw(spark, base))
    return conv.select("id", "extracted_at", *domain.DOUBLE_COLUMNS, *domain.INT_COLUMNS)


def null_counts_after_conform(spark: SparkSession, base: str) -> DataFrame:
    """NULLs per modelling column after conversion: what the fills and row removal face."""
    raw = _raw(spark, base)
    rule = prepare.fit_sparse_rule(raw)
    conformed = prepare.derive_model_columns(cleaning.exclude_open_statuses(raw), rule)
    columns = [c for c in conformed.columns if c not in ("id", "loan_describe")]
    return cleaning.null_counts(conformed, columns)


def _regional(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.derive_region_and_employment(_finished(spark, base))


def impute_employment_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Missing employment years filled with the region's approximate lower median."""
    df = _regional(spark, base).select("id", "extracted_at", "region", "emp_length_int")
    return cleaning.impute_median(df, "emp_length_int", "region", bounded_groups=True)


def impute_last_payment_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Missing last-payment months filled with the region's most frequent month."""
    df = _regional(spark, base).select("id", "extracted_at", "region", "last_pymnt_d")
    return cleaning.impute_mode(df, "last_pymnt_d", "region", bounded_groups=True)


def filter_outlier_limits(spark: SparkSession, base: str) -> DataFrame:
    """Rows within every inclusive upper limit, with the six limited columns converted."""
    limited = list(domain.UPPER_LIMITS)
    conv = cleaning.conform(_raw(spark, base).select("id", "extracted_at", *limited))
    return cleaning.filter_upper_bounds(conv).select(
        "id", "extracted_at", "annual_inc", "dti", "open_acc", "total_acc", "revol_util", "revol_bal")


def cast_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Per converted column: present raw values and those that are not readable numbers.

    The prepare job measures it in the same pass as the sparse-column rule and
    publishes it beside the curated table; this returns the published report.
    """
    out = _prepare(spark, base)
    return tables.read_parquet(spark, out.cast_failures)


def parse_issue_month(spark: SparkSession, base: str) -> DataFrame:
    """Issue month text to the first day of the month; other text gives NULL."""
    return _raw(spark, base).select("id", "extracted_at", "issue_d",
                                    parsing.parse_month("issue_d").alias("issue_month"))


def column_roles(columns: list[str]) -> list[tuple[str, str]]:
    """Role of each raw column in the prepare job: leakage, identifier, key or kept."""
    roles = []
    for c in columns:
        if c in domain.LEAKAGE_COLUMNS:
            roles.append((c, "leakage"))
        elif c in domain.IDENTIFIER_COLUMNS:
            roles.append((c, "identifier"))
        elif c == domain.KEY_COLUMN:
            roles.append((c, "key"))
        else:
            roles.append((c, "kept"))
    return roles


def drop_leakage_and_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Which raw columns the prepare job drops as leakage or identifiers."""
    raw = tables.read_parquet(spark, tables.table_path(base, "loan_history"))
    return spark.createDataFrame(column_roles(raw.columns), "column_name string, role string")


# --- the prepare job and its outputs ------------------------------------------------------------

def _prepare(spark: SparkSession, base: str) -> prepare.PrepareOutputs:
    return prepare.run_prepare(spark, tables.table_path(base, "loan_history"), session.work_path(spark, "prepare"))


def curate_loan_history(spark: SparkSession, base: str) -> DataFrame:
    """Run the prepare job; returns the published curated loans table."""
    out = _prepare(spark, base)
    return tables.read_parquet(spark, out.curated)


def split_history_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Run the prepare job; returns the placed rows of its history and holdout tables."""
    out = _prepare(spark, base)
    history = tables.read_parquet(spark, out.history).select("id", "issue_d", F.lit("history").alias("split"))
    holdout = tables.read_parquet(spark, out.holdout).select("id", "issue_d", F.lit("holdout").alias("split"))
    return history.unionByName(holdout)


def cleaning_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Run the prepare job; returns the row counts of each stage from the same run."""
    out = _prepare(spark, base)
    return tables.read_parquet(spark, out.stage_counts)


def cleaned_loans(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned loans before the final projection, with every column they carry."""
    return prepare.clean_loans(_raw(spark, base)).cleaned


# --- outcome profiles ---------------------------------------------------------------------------

def _bad_rate(df: DataFrame, by: str) -> DataFrame:
    return (df.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col(domain.LABEL) == 0).alias("n_bad"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n_loans")))


def bad_rate_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Share of bad loans per region among finished loans; NULL region is its own group."""
    df = cleaning.label_outcome(_finished(spark, base)).withColumn("region", parsing.region_of_state("addr_state"))
    return _bad_rate(df, "region").select("region", "n_loans", "n_bad", "bad_rate")


def bad_rate_by_issue_year(spark: SparkSession, base: str) -> DataFrame:
    """Vintage view: share of bad loans per issue year; unparseable months form a NULL year."""
    df = cleaning.label_outcome(_finished(spark, base)).withColumn(
        "issue_year", F.year(parsing.parse_month("issue_d")))
    return _bad_rate(df, "issue_year").select("issue_year", "n_loans", "n_bad", "bad_rate")


def loan_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows per exact status text; NULL is its own group."""
    return _raw(spark, base).groupBy("loan_status").agg(F.count(F.lit(1)).alias("n_rows"))


def ranked_counts(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Counts per value ranked largest first, ties by value; ranks are 1..k without gaps.

    The window runs over the aggregated counts (one row per distinct value),
    not over the input rows.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.desc(count_name), F.asc_nulls_first(column))
    return counts.withColumn("rank", F.row_number().over(w))


def ranked_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Statuses of finished loans ranked by frequency."""
    return ranked_counts(_finished(spark, base), "loan_status")


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Good and bad finished loans: count, share of all finished rows and rank."""
    labelled = cleaning.label_outcome(_finished(spark, base))
    ranked = ranked_counts(labelled, "loan_describe")
    total = F.sum("n_rows").over(Window.partitionBy())
    return ranked.select("loan_describe", "n_rows", (F.col("n_rows") / total).alias("share"), "rank")


def sample_rows(df: DataFrame, n: int, seed: int, keys: list[str], oversample: float = 3.0) -> DataFrame:
    """Exactly ``min(n, distinct keys)`` distinct rows in a seed-fixed pseudo-random order.

    Each key gets a hash draw in [0, 1).  Instead of sorting every row, the
    rows are first cut to those whose draw lies under a threshold expected to
    keep about ``oversample * n`` keys; only that small remainder is
    deduplicated and sorted.  If the cut keeps fewer than ``n`` distinct keys
    the threshold doubles until it does (or covers everything), so the
    result is exact, never capped by the cut.
    """
    u = hashing.uniform(seed, *keys)
    keyed = df.withColumn("__u", u)
    total = df.select(*keys).count()
    threshold = 1.0 if total == 0 else min(1.0, oversample * n / total)
    while True:
        cut = keyed.filter(F.col("__u") < F.lit(threshold)) if threshold < 1.0 else keyed
        distinct = cut.dropDuplicates(keys)
        if threshold >= 1.0 or distinct.count() >= n:
            break
        threshold = min(1.0, threshold * 2)
    return distinct.orderBy("__u", *keys).limit(n).drop("__u")


def sample_loans_fixed_size(spark: SparkSession, base: str) -> DataFrame:
    """1,000 distinct finished loan rows with repaid principal, amount and label."""
    df = cleaning.label_outcome(_finished(spark, base)).select(
        "id", "extracted_at",
        parsing.lenient_double("total_rec_prncp").alias("total_rec_prncp"),
        parsing.lenient_double("loan_amnt").alias("loan_amnt"),
        domain.LABEL)
    return sample_rows(df, domain.SAMPLE_SIZE, domain.SEED, ["id", "extracted_at"])


# --- exploration of the cleaned loans -----------------------------------------------------------

def loan_correlations(spark: SparkSession, base: str) -> DataFrame:
    """r of every pair of numeric columns of the cleaned loans, the label among them.

    Cleaned loans miss no value, so every pair is measured on all of them.  Their numeric
    columns are written once, as the matrix reads them several times.
    """
    cleaned = cleaned_loans(spark, base)
    names = profiling.numeric_columns(cleaned, exclude=["id"])
    path = session.work_path(spark, "loan_numbers")
    tables.write_parquet(cleaned.select(*names), path)
    return profiling.correlation_matrix(tables.read_parquet(spark, path), names)


def with_label(correlations: DataFrame) -> DataFrame:
    """The part of a correlation matrix that concerns the label: ``feature, correlation, rank``."""
    return profiling.ranked(correlations.filter((F.col("feature_b") == domain.LABEL) & (F.col("feature_a") != domain.LABEL))
                            .select(F.col("feature_a").alias("feature"), "correlation"))


def target_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of every numeric column of the cleaned loans with the label, over all rows."""
    return with_label(loan_correlations(spark, base))


def shortlist(corrs: DataFrame, k: int = domain.TOP_NUMERIC_K,
              exclude=domain.TOP_NUMERIC_EXCLUDED) -> DataFrame:
    """Top ``k`` by absolute r, then near-duplicates removed (so fewer than ``k`` may remain)."""
    top = features.top_by_abs(corrs.select("feature", "correlation"), k)
    return top.filter(~F.col("feature").isin(*exclude))


def top_correlated_features(spark: SparkSession, base: str) -> DataFrame:
    """Shortlist of the numeric features most correlated with the label."""
    return shortlist(target_correlations(spark, base)).select("feature", "correlation", "position")


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise r among the shortlisted features: a part of the matrix that also gives the shortlist."""
    matrix = loan_correlations(spark, base)
    names = [r["feature"] for r in shortlist(with_label(matrix)).collect()]  # at most one a column
    return matrix.filter(F.col("feature_a").isin(names) & F.col("feature_b").isin(names))


CORRELATION_REPORT_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("correlation", T.DoubleType()),
])


def correlation_report_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the label-correlation report as headed CSV and read it back with a declared schema."""
    path = session.work_path(spark, "correlation_report")
    report = target_correlations(spark, base).select("feature", "correlation")
    tables.write_csv(report.coalesce(1), path)
    return tables.read_csv(spark, path, CORRELATION_REPORT_SCHEMA)


def find_binary_columns(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Text columns of the cleaned loans that take exactly two values (NULL counts as one).

    The list is fitted once and stored at ``store_path``, so that later batches encode the same columns.
    """
    return fitted_once(spark, store_path or session.work_path(spark, "binary_columns"),
                       lambda: features.binary_columns(cleaned_loans(spark, base)).coalesce(1))


def find_multi_category_columns(spark: SparkSession, base: str) -> DataFrame:
    """Non-numeric cleaned-loan columns with more than two values, target-encoding candidates."""
    return features.multi_category_columns(cleaned_loans(spark, base))


# --- reference SQL (DuckDB dialect) over the raw table, for tests -------------------------------

_REGION_CASE = """CASE
      WHEN addr_state IN ('CA','OR','UT','WA','CO','NV','AK','MT','HI','WY','ID') THEN 'west'
      WHEN addr_state IN ('AZ','TX','NM','OK') THEN 'south west'
      WHEN addr_state IN ('GA','NC','VA','FL','KY','SC','LA','AL','WV','DC','AR','DE','MS','TN') THEN 'south east'
      WHEN addr_state IN ('IL','MO','MN','OH','WI','KS','MI','SD','IA','NE','IN','ND') THEN 'mid west'
      WHEN addr_state IN ('CT','NY','PA','NJ','RI','MA','MD','VT','NH','ME') THEN 'north east'
    END"""

_FINISHED_LABELLED = """SELECT *,
    CASE WHEN loan_status IN ('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off',
                              'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)') THEN 0 ELSE 1 END
      AS loan_describe_int
  FROM loan_history
  WHERE loan_status IS NOT NULL AND loan_status NOT IN ('Current', 'Oct-2015')"""

LOAN_STATUS_COUNTS_SQL = "SELECT loan_status, count(*) AS n_rows FROM loan_history GROUP BY loan_status"

BAD_RATE_BY_REGION_SQL = f"""
SELECT region, count(*) AS n_loans, count(*) FILTER (WHERE loan_describe_int = 0) AS n_bad,
       (count(*) FILTER (WHERE loan_describe_int = 0)) / count(*) AS bad_rate
FROM (SELECT {_REGION_CASE} AS region, loan_describe_int FROM ({_FINISHED_LABELLED}))
GROUP BY region
"""

BAD_RATE_BY_ISSUE_YEAR_SQL = f"""
SELECT issue_year, count(*) AS n_loans, count(*) FILTER (WHERE loan_describe_int = 0) AS n_bad,
       (count(*) FILTER (WHERE loan_describe_int = 0)) / count(*) AS bad_rate
FROM (SELECT CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{{3}}-[0-9]{{4}}')
                  THEN CAST(year(try_strptime(issue_d, '%b-%Y')) AS INTEGER) END AS issue_year,
             loan_describe_int
      FROM ({_FINISHED_LABELLED}))
GROUP BY issue_year
"""

RANKED_STATUS_COUNTS_SQL = f"""
SELECT loan_status, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, loan_status ASC) AS INTEGER) AS rank
FROM (SELECT loan_status, count(*) AS n_rows FROM ({_FINISHED_LABELLED}) GROUP BY loan_status)
"""

LABEL_BALANCE_SQL = f"""
SELECT loan_describe, n_rows, n_rows / sum(n_rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n_rows DESC, loan_describe ASC) AS INTEGER) AS rank
FROM (SELECT CASE WHEN loan_describe_int = 0 THEN 'bad loan' ELSE 'good loan' END AS loan_describe,
             count(*) AS n_rows
      FROM ({_FINISHED_LABELLED}) GROUP BY 1)
"""

_NUMBER_SQL = "regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _double_sql(c: str) -> str:
    return f"CASE WHEN {_NUMBER_SQL.format(c=c)} THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"


def _int_sql(c: str) -> str:
    return f"TRY_CAST(trunc({_double_sql(c)}) AS INTEGER)"


COLUMN_NULL_FRACTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN \"{c}\" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction "
    f"FROM loan_history WHERE loan_status IS NOT NULL AND loan_status NOT IN ('Current', 'Oct-2015')"
    for c in ("id",) + schemas.RAW_TEXT_COLUMNS + ("extracted_at",))

LABEL_LOAN_OUTCOME_SQL = f"""
SELECT id, CAST(extracted_at AS TIMESTAMP) AS extracted_at, loan_status, loan_describe_int,
       CASE WHEN loan_describe_int = 0 THEN 'bad loan' ELSE 'good loan' END AS loan_describe
FROM ({_FINISHED_LABELLED})
"""

MAP_STATE_REGION_SQL = f"""
SELECT id, CAST(extracted_at AS TIMESTAMP) AS extracted_at, addr_state, {_REGION_CASE} AS region FROM loan_history
"""

PARSE_EMPLOYMENT_YEARS_SQL = """
SELECT id, CAST(extracted_at AS TIMESTAMP) AS extracted_at, emp_length, emp_years,
       CAST(trunc(emp_years) AS INTEGER) AS emp_length_int
FROM (SELECT *, CASE emp_length WHEN '< 1 year' THEN 0.5 WHEN '1 year' THEN 1.0 WHEN '2 years' THEN 2.0
                 WHEN '3 years' THEN 3.0 WHEN '4 years' THEN 4.0 WHEN '5 years' THEN 5.0 WHEN '6 years' THEN 6.0
                 WHEN '7 years' THEN 7.0 WHEN '8 years' THEN 8.0 WHEN '9 years' THEN 9.0
                 WHEN '10+ years' THEN 10.0 END AS emp_years
      FROM loan_history)
"""

PARSE_ISSUE_MONTH_SQL = """
SELECT id, CAST(extracted_at AS TIMESTAMP) AS extracted_at, issue_d,
       CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(issue_d, '%b-%Y') AS DATE) END AS issue_month
FROM loan_history
"""

FILTER_OUTLIER_LIMITS_SQL = f"""
SELECT * FROM (
  SELECT id, CAST(extracted_at AS TIMESTAMP) AS extracted_at, {_double_sql('annual_inc')} AS annual_inc,
         {_double_sql('dti')} AS dti, {_int_sql('open_acc')} AS open_acc, {_int_sql('total_acc')} AS total_acc,
         {_double_sql('revol_util')} AS revol_util, {_double_sql('revol_bal')} AS revol_bal
  FROM loan_history)
WHERE annual_inc <= 270000 AND dti <= 60 AND open_acc <= 50 AND total_acc <= 100
  AND revol_util <= 120 AND revol_bal <= 270000
"""

CAST_FAILURE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({conv}) IS NULL) AS n_failed FROM loan_history"
    for c, conv in [(c, _double_sql(c)) for c in domain.DOUBLE_COLUMNS] + [(c, _int_sql(c)) for c in domain.INT_COLUMNS])

DROP_LEAKAGE_AND_IDENTIFIERS_SQL = f"""
SELECT column_name,
       CASE WHEN column_name IN ({", ".join(repr(c) for c in domain.LEAKAGE_COLUMNS)}) THEN 'leakage'
            WHEN column_name IN ({", ".join(repr(c) for c in domain.IDENTIFIER_COLUMNS)}) THEN 'identifier'
            WHEN column_name = 'id' THEN 'key' ELSE 'kept' END AS role
FROM information_schema.columns WHERE table_name = 'loan_history'
"""

SPARSE_COLUMN_PRUNING_SQL = f"""
SELECT column_name, null_fraction, null_fraction <= 0.2 AS kept FROM ({COLUMN_NULL_FRACTIONS_SQL})
"""

CONFORM_NUMERIC_TEXT_SQL = "SELECT id, CAST(extracted_at AS TIMESTAMP) AS extracted_at, " + ", ".join(
    [f"{_double_sql(c)} AS {c}" for c in domain.DOUBLE_COLUMNS] + [f"{_int_sql(c)} AS {c}" for c in domain.INT_COLUMNS]
) + " FROM loan_history"

IMPUTE_LAST_PAYMENT_BY_REGION_SQL = f"""
WITH f AS (SELECT id, CAST(extracted_at AS TIMESTAMP) AS extracted_at, {_REGION_CASE} AS region, last_pymnt_d
           FROM ({_FINISHED_LABELLED})),
m AS (SELECT region, last_pymnt_d AS mode
      FROM (SELECT region, last_pymnt_d, count(*) AS n FROM f
            WHERE region IS NOT NULL AND last_pymnt_d IS NOT NULL GROUP BY region, last_pymnt_d)
      QUALIFY row_number() OVER (PARTITION BY region ORDER BY n DESC, last_pymnt_d) = 1)
SELECT f.id, f.extracted_at, f.region, coalesce(f.last_pymnt_d, m.mode) AS last_pymnt_d
FROM f LEFT JOIN m ON f.region = m.region
"""


def _null_counts_after_conform_sql() -> str:
    skip = set(domain.LEAKAGE_COLUMNS) | set(domain.IDENTIFIER_COLUMNS) | {"id"}
    convert = {**{c: _double_sql(c) for c in domain.DOUBLE_COLUMNS}, **{c: _int_sql(c) for c in domain.INT_COLUMNS}}
    parts = []
    for c in schemas.RAW_TEXT_COLUMNS + ("extracted_at",):
        if c in skip:
            continue
        value = convert.get(c, f'"{c}"')
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE ({value}) IS NULL) AS null_count, "
                     f"avg(CASE WHEN \"{c}\" IS NULL THEN 1.0 ELSE 0.0 END) AS frac FROM f")
    emp = ("CASE emp_length WHEN '< 1 year' THEN 0 WHEN '1 year' THEN 1 WHEN '2 years' THEN 2 WHEN '3 years' THEN 3 "
           "WHEN '4 years' THEN 4 WHEN '5 years' THEN 5 WHEN '6 years' THEN 6 WHEN '7 years' THEN 7 "
           "WHEN '8 years' THEN 8 WHEN '9 years' THEN 9 WHEN '10+ years' THEN 10 END")
    derived = [
        "SELECT 'loan_describe_int' AS column_name, count(*) FILTER (WHERE loan_describe_int IS NULL), 0.0 FROM f",
        f"SELECT 'region', count(*) FILTER (WHERE ({_REGION_CASE}) IS NULL), 0.0 FROM f",
        f"SELECT 'emp_length_int', count(*) FILTER (WHERE ({emp}) IS NULL), 0.0 FROM f",
    ]
    body = "\nUNION ALL\n".join(parts + derived)
    return f"WITH f AS ({_FINISHED_LABELLED})\nSELECT column_name, null_count FROM ({body}) WHERE frac <= 0.2"


NULL_COUNTS_AFTER_CONFORM_SQL = _null_counts_after_conform_sql()
