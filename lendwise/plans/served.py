"""Queries over the served (curated) loans: profiles, encodings, splits and fixed-weight scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.functions import scoring
from lendwise.operators import cleaning, features, predictions, profiling
from lendwise.sources import tables
from lendwise.sources.versions import fitted_once


def _loans(spark: SparkSession, base: str) -> DataFrame:
    return tables.served_loans(spark, base)


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return _loans(spark, base).filter(F.col(domain.LABEL).isNotNull())


# --- profiles -----------------------------------------------------------------------------------

def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric column but the id."""
    loans = _loans(spark, base)
    return profiling.numeric_summary(loans, profiling.numeric_columns(loans, exclude=["id"]))


def columns_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Served loan columns with their type and kind, to pick correlation and encoding inputs."""
    rows = [(f.name, profiling.type_name(f.dataType), profiling.kind_of(f.dataType))
            for f in tables.read_parquet(spark, tables.table_path(base, "served_loans")).schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, kind string")


def bad_rate_by_term_and_purpose(spark: SparkSession, base: str) -> DataFrame:
    """Share of bad loans per (term, purpose) among labelled served loans."""
    return (_labelled(spark, base).groupBy("term", "purpose")
            .agg(F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col(domain.LABEL) == 0).alias("n_bad"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n_loans")))


def drop_incomplete_loans(spark: SparkSession, base: str) -> DataFrame:
    """Served loans with every field present (no NULL, no NaN)."""
    return cleaning.drop_incomplete(_loans(spark, base))


def sample_loans_fraction(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible 1% sample, decided by (seed, id) alone."""
    return features.hash_sample(_loans(spark, base), domain.SAMPLE_FRACTION, domain.SEED)


def random_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """80/20 train/test assignment of every served loan, decided by (seed, id) alone."""
    return features.hash_split(_loans(spark, base).select("id")).select("id", "split")


# --- encodings ----------------------------------------------------------------------------------

def encode_binary_columns(spark: SparkSession, base: str) -> DataFrame:
    """0/1 codes of the three flag columns (0 for the more frequent value), long format."""
    loans = _loans(spark, base)
    model = features.fit_binary_encoder(loans)
    encoded = features.encode_binary(model, loans, keep_originals=True)
    return features.binary_codes_long(encoded)


def fit_purpose_encoding(loans: DataFrame) -> DataFrame:
    return features.fit_target_encoding(loans, "purpose")


def target_encode_purpose(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Smoothed good-loan rate per purpose plus the prior row.

    The rates are fitted once and stored at ``store_path``, for new loans to be encoded alike.
    """
    return fitted_once(spark, store_path or session.work_path(spark, "purpose_encoding"),
                       lambda: fit_purpose_encoding(_loans(spark, base)))


def encoded_feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """r of the binary flag codes and the purpose encoding with the label; the six strongest."""
    loans = _loans(spark, base)
    binary = features.fit_binary_encoder(loans)
    encoding = features.TargetEncoding(fit_purpose_encoding(loans), "purpose")
    labelled = features.encode_binary(binary, loans.filter(F.col(domain.LABEL).isNotNull()), keep_originals=True)
    encoded = encoding.apply(labelled)
    cols = [f"{c}_binary" for c in domain.FLAG_COLUMNS] + ["purpose_encoded"]
    corrs = profiling.target_correlations(encoded, domain.LABEL, cols).drop("rank")
    return features.top_by_abs(corrs, domain.TOP_ENCODED_K).select("feature", "correlation", "position")


def term_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Term index (by descending frequency) and its one-hot slots, fitted once on the served loans."""
    loans = _loans(spark, base)
    # Fitted once and stored; every batch applies the stored index.
    path = session.work_path(spark, "term_encoder")
    features.fit_term_encoder(loans).write().save(path)
    from pyspark.ml import PipelineModel
    out = PipelineModel.load(path).transform(loans)
    return out.select("id", "term", F.col("term_index").cast("int").alias("term_index"),
                      features.one_hot_array("term_onehot").alias("onehot"))


def fit_feature_model(loans: DataFrame):
    """Term index fitted on every served loan (as the one-hot query fits it), then the assembler.

    The assembler has no fitted state, so fitting never evaluates it and
    unscorable rows may be present here.
    """
    from pyspark.ml import Pipeline
    return Pipeline(stages=features.feature_stages()).fit(loans)


def assemble_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 14-slot model input of every scorable served loan."""
    loans = _loans(spark, base)
    return features.assemble(fit_feature_model(loans), loans)


def unscorable_served_loans(spark: SparkSession, base: str) -> DataFrame:
    """Served loans that cannot be scored, with the missing inputs named in slot order."""
    return features.unscorable(_loans(spark, base))


# --- deployed coefficients ----------------------------------------------------------------------

def _weights(spark: SparkSession, base: str) -> scoring.LinearWeights:
    return scoring.LinearWeights.from_table(tables.model_weights(spark, base))


def score_with_weights(loans: DataFrame, weights: scoring.LinearWeights, keep=("id",)) -> DataFrame:
    """``keep`` columns plus ``p_good`` and ``prediction`` for every scorable loan."""
    p = weights.probability()
    return features.scorable(loans).select(*keep, p.alias("p_good"), scoring.approve(p).alias("prediction"))


def score_with_fixed_weights(spark: SparkSession, base: str) -> DataFrame:
    """Repayment probability and class of every scorable served loan under the deployed coefficients."""
    return score_with_weights(_loans(spark, base), _weights(spark, base))


def fixed_weight_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of the deployed coefficients on labelled served loans (ties count one half)."""
    scored = score_with_weights(_loans(spark, base), _weights(spark, base), keep=("id", domain.LABEL))
    return predictions.exact_auc(spark, scored, "p_good")


def p_good_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the repayment probability over every scorable served loan."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    scored = score_with_weights(_loans(spark, base), _weights(spark, base))
    values = scored.agg(F.percentile_approx("p_good", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")


# --- reference SQL (DuckDB dialect) over the served tables, for tests ---------------------------

BAD_RATE_BY_TERM_AND_PURPOSE_SQL = """
SELECT term, purpose, count(*) AS n_loans, count(*) FILTER (WHERE loan_describe_int = 0) AS n_bad,
       (count(*) FILTER (WHERE loan_describe_int = 0)) / count(*) AS bad_rate
FROM served_loans WHERE loan_describe_int IS NOT NULL
GROUP BY term, purpose
"""

_DOUBLES = ("int_rate", "fico_range_low", "dti", "loan_amnt", "avg_cur_bal", "bc_open_to_buy")

DROP_INCOMPLETE_LOANS_SQL = "SELECT * FROM served_loans WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in domain.CURATED_COLUMNS] + [f"NOT isnan({c})" for c in _DOUBLES])

_SCORABLE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in domain.NUMERIC_FEATURES)

_MARGIN = ("(SELECT weight FROM model_weights WHERE feature = 'intercept') + "
           + " + ".join(f"(SELECT weight FROM model_weights WHERE feature = '{c}') * CAST({c} AS DOUBLE)"
                        for c in domain.NUMERIC_FEATURES)
           + " + coalesce((SELECT weight FROM model_weights WHERE feature = 'term=' || s.term), 0.0)")

SCORE_WITH_FIXED_WEIGHTS_SQL = f"""
SELECT id, p_good, CASE WHEN p_good > 0.5 THEN 1 ELSE 0 END AS prediction
FROM (SELECT id, 1.0 / (1.0 + exp(-({_MARGIN}))) AS p_good FROM served_loans s WHERE {_SCORABLE})
"""

FIXED_WEIGHT_AUC_SQL = f"""
WITH scored AS (
  SELECT loan_describe_int AS y, 1.0 / (1.0 + exp(-({_MARGIN}))) AS p
  FROM served_loans s WHERE {_SCORABLE} AND loan_describe_int IS NOT NULL),
per AS (SELECT p, count(*) FILTER (WHERE y = 1) AS g, count(*) FILTER (WHERE y = 0) AS b FROM scored GROUP BY p),
cum AS (SELECT p, g, b, coalesce(sum(b) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM per)
SELECT sum(g) AS n_good, sum(b) AS n_bad,
       CASE WHEN sum(g) = 0 OR sum(b) = 0 THEN NULL
            ELSE sum(g * (below + 0.5 * b)) / (sum(g) * sum(b)) END AS auc
FROM cum
"""

_SUMMARY_COLUMNS = tuple(c for c in domain.CURATED_COLUMNS if c not in (
    "id", "region", "issue_d", "debt_settlement_flag", "term", "purpose", "hardship_flag", "pymnt_plan"))

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM served_loans" for c in _SUMMARY_COLUMNS)

TARGET_ENCODE_PURPOSE_SQL = """
WITH labelled AS (SELECT purpose, loan_describe_int AS y FROM served_loans WHERE loan_describe_int IS NOT NULL),
prior AS (SELECT avg(y) AS p FROM labelled)
SELECT purpose, count(*) AS n, CAST(sum(y) AS BIGINT) AS n_good,
       (sum(y) + 0.2 * (SELECT p FROM prior)) / (count(*) + 0.2) AS encoded
FROM labelled WHERE purpose IS NOT NULL GROUP BY purpose
UNION ALL
SELECT NULL, 0, 0, (SELECT p FROM prior)
"""

ENCODE_BINARY_COLUMNS_SQL = "\nUNION ALL\n".join(f"""
SELECT s.id, '{c}' AS column_name, s.{c} AS value, CAST(r.code AS DOUBLE) AS code
FROM served_loans s
JOIN (SELECT v, row_number() OVER (ORDER BY n DESC, v) - 1 AS code
      FROM (SELECT {c} AS v, count(*) AS n FROM served_loans WHERE {c} IS NOT NULL GROUP BY {c})) r
  ON s.{c} = r.v
WHERE s.debt_settlement_flag IS NOT NULL AND s.hardship_flag IS NOT NULL AND s.pymnt_plan IS NOT NULL"""
    for c in domain.FLAG_COLUMNS)

COLUMNS_BY_TYPE_SQL = """
SELECT column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric'
            WHEN data_type = 'VARCHAR' THEN 'text' ELSE 'other' END AS kind
FROM information_schema.columns WHERE table_name = 'served_loans'
"""

_TERM_INDEX_SQL = """
terms AS (SELECT term, row_number() OVER (ORDER BY n DESC, term) - 1 AS idx
          FROM (SELECT term, count(*) AS n FROM served_loans WHERE term IS NOT NULL GROUP BY term)),
k AS (SELECT count(*) AS k FROM terms),
indexed AS (SELECT s.*, coalesce(t.idx, (SELECT k FROM k)) AS term_index,
                   list_transform(range((SELECT k FROM k)),
                                  lambda i: CASE WHEN i = coalesce(t.idx, -1) THEN 1.0 ELSE 0.0 END::DOUBLE) AS onehot
            FROM served_loans s LEFT JOIN terms t ON s.term = t.term)"""

TERM_ONE_HOT_SQL = f"""
WITH {_TERM_INDEX_SQL}
SELECT id, term, CAST(term_index AS INTEGER) AS term_index, onehot FROM indexed
"""

ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH {_TERM_INDEX_SQL}
SELECT id, list_concat([{", ".join(f"CAST({c} AS DOUBLE)" for c in domain.NUMERIC_FEATURES)}], onehot) AS features,
       loan_describe_int
FROM indexed WHERE {_SCORABLE}
"""

_MISSING_LIST = ("list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN '{c}' END" for c in domain.NUMERIC_FEATURES)
    + "], lambda x: x IS NOT NULL)")

UNSCORABLE_SERVED_LOANS_SQL = f"""
SELECT id, {_MISSING_LIST} AS missing FROM served_loans WHERE NOT ({_SCORABLE})
"""
