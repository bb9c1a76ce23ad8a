"""Prepare job: raw loan export -> cleaned, labelled, curated loan tables.

Stages, in the order that changes the result:

1. remove open loans (NULL, 'Current', 'Oct-2015' status);
2. drop columns more than 20% NULL over the remaining rows (fitted once);
3. label the outcome, derive region and employment years;
4. drop repayment (leakage) columns and identifiers;
5. convert numeric text leniently;
6. fill employment years (region median) and last payment month (region mode);
7. remove incomplete rows, then rows above the outlier limits;
8. project the 20 served columns plus the key, parsing the issue month.

The only actions before the writes learn the sparse columns and the region fills;
their few result rows are sized by the column count.  The complete rows are written
once; every published table and stage count is derived from that write.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, schemas, session
from lendwise.functions import parsing
from lendwise.operators import cleaning
from lendwise.sources import tables


@dataclass
class SparseRule:
    """Fitted state of the sparse-column rule: NULL shares over status-filtered rows."""

    fractions: dict[str, float | None]
    threshold: float = domain.SPARSE_THRESHOLD
    raw_rows: int | None = None
    filtered_rows: int | None = None
    # (column, present raw values, values the lenient conversion rejects), over all raw rows.
    cast_failures: list[tuple[str, int, int]] | None = None
    # (region, median of employment years, most frequent last payment month), over status-filtered rows.
    fills: list[tuple[str, int | None, str | None]] | None = None

    @property
    def dropped(self) -> list[str]:
        return cleaning.sparse_columns(self.fractions, self.threshold)

    def kept(self, columns: list[str]) -> list[str]:
        drop = set(self.dropped)
        return [c for c in columns if c not in drop]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, f, not (f is not None and f > self.threshold)) for c, f in self.fractions.items()]
        schema = "column_name string, null_fraction double, kept boolean"
        return spark.createDataFrame(rows, schema)

    def fills_frame(self, spark: SparkSession) -> DataFrame:
        """The region fills as a table of one row a region, five at most."""
        return spark.createDataFrame(self.fills or [], FILLS_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame, threshold: float = domain.SPARSE_THRESHOLD,
                   fills: DataFrame | None = None) -> "SparseRule":
        known = None if fills is None else [tuple(r) for r in fills.select(*FILL_COLUMNS).collect()]
        return cls({r["column_name"]: r["null_fraction"] for r in df.collect()}, threshold, fills=known)


#: Counts of one aggregation.
COUNTS_AT_ONCE = 16
FILL_COLUMNS = ("region", "__median_emp_length_int", "__mode_last_pymnt_d")
FILLS_SCHEMA = "region string, __median_emp_length_int int, __mode_last_pymnt_d string"


def fit_rules(raw: DataFrame, threshold: float = domain.SPARSE_THRESHOLD) -> SparseRule:
    """Everything that cleaning learns from the raw rows: the sparse columns and the region fills.

    The fills are the median of a region's employment years and its most frequent last
    payment month, over finished loans.  They come from an aggregation of their own, which
    reads four columns only.
    """
    rule = fit_sparse_rule(raw, threshold, with_cast_failures=True)
    kept = rule.kept(raw.columns)
    finished = raw.filter(_finished()).select(
        parsing.region_of_state("addr_state").alias("region"),
        (parsing.employment_years_int(F.col("emp_length")) if "emp_length" in kept else F.lit(None).cast("int")).alias("emp_length_int"),
        (F.col("last_pymnt_d") if "last_pymnt_d" in kept else F.lit(None).cast("string")).alias("last_pymnt_d"))
    fills = cleaning.group_statistics(finished, "region", median_of=["emp_length_int"], mode_of=["last_pymnt_d"])
    rule.fills = [tuple(r) for r in fills.select(*FILL_COLUMNS).collect()]
    return rule


def _finished() -> Column:
    status = F.col("loan_status")
    return status.isNotNull() & ~status.isin(*domain.OPEN_STATUSES)


def _count_all(rows: DataFrame, counts: list[tuple[str, Column]]) -> dict[str, int]:
    """Many named counts over the same rows, in one job.

    One aggregation of them all is too large to be compiled and takes many times as long.
    Each small one reads only its own columns, so no column is read much more than once.
    """
    parts = []
    for i in range(0, len(counts), COUNTS_AT_ONCE):
        some = counts[i: i + COUNTS_AT_ONCE]
        named = F.array(*[F.struct(F.lit(name).alias("name"), F.col(f"n{k}").alias("n")) for k, (name, _) in enumerate(some)])
        parts.append(rows.agg(*[count.alias(f"n{k}") for k, (_, count) in enumerate(some)]).select(F.inline(named)))
    return {r["name"]: r["n"] for r in reduce(DataFrame.unionAll, parts).collect()}


def fit_sparse_rule(raw: DataFrame, threshold: float = domain.SPARSE_THRESHOLD,
                    with_cast_failures: bool = False) -> SparseRule:
    """Counts over the raw rows: raw count, status-filtered count and NULL shares.

    NULL shares are measured over the status-filtered rows only, so the rule
    sees exactly the rows the later stages see.  With ``with_cast_failures``
    the same job also counts, per converted column, the present raw values
    and those the lenient conversion rejects.
    """
    finished = _finished()
    aggs = [("__raw", F.count(F.lit(1))), ("__filtered", F.count_if(finished))]
    aggs += [(c, F.count_if(finished & F.col(cleaning._quoted(c)).isNull())) for c in raw.columns]
    specs = cleaning.conversion_specs(raw.columns) if with_cast_failures else []
    for c, conv in specs:
        aggs.append((f"__present_{c}", F.count(F.col(c))))
        aggs.append((f"__failed_{c}", F.count_if(F.col(c).isNotNull() & conv.isNull())))
    row = _count_all(raw, aggs)
    raw_rows, filtered = row.pop("__raw"), row.pop("__filtered")
    failures = [(c, row.pop(f"__present_{c}"), row.pop(f"__failed_{c}")) for c, _ in specs] or None
    fractions = {c: (n / filtered if filtered else None) for c, n in row.items()}
    return SparseRule(fractions, threshold, raw_rows, filtered, failures)


@dataclass
class CleanedLoans:
    """The lazy frames of each cleaning stage, sharing one lineage."""

    status_filtered: DataFrame
    conformed: DataFrame
    imputed: DataFrame
    complete: DataFrame
    cleaned: DataFrame
    rule: SparseRule

    @property
    def curated(self) -> DataFrame:
        return curate_projection(self.cleaned)


def derive_model_columns(status_filtered: DataFrame, rule: SparseRule) -> DataFrame:
    """Stages 2-5: prune sparse columns, label, derive, drop leakage and identifiers, convert."""
    kept = status_filtered.select(*[cleaning._quoted(c) for c in rule.kept(status_filtered.columns)])
    labelled = cleaning.label_outcome(kept)
    derived = labelled.withColumns({
        "region": parsing.region_of_state("addr_state"),
        "emp_length_int": parsing.employment_years_int(F.col("emp_length")) if "emp_length" in kept.columns
        else F.lit(None).cast("int"),
    })
    dropped = derived.drop(*domain.LEAKAGE_COLUMNS, *domain.IDENTIFIER_COLUMNS)
    return cleaning.conform(dropped)


def impute_region_fills(df: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Stage 6: region median of employment years, region mode of last payment month.

    ``fills`` are these values as learned before; without them they are taken from ``df``.
    """
    median_of = ["emp_length_int"] if "emp_length_int" in df.columns else []
    mode_of = ["last_pymnt_d"] if "last_pymnt_d" in df.columns else []
    if not median_of and not mode_of:
        return df
    stats = fills
    if stats is None:
        stats = cleaning.group_statistics(df, "region", median_of=median_of, mode_of=mode_of)
    # Regions come from a fixed five-value map, so the statistics hold at most five rows.
    return cleaning.fill_from_groups(df, stats, "region", median_of=median_of, mode_of=mode_of, bounded_groups=True)


def clean_loans(raw: DataFrame, rule: SparseRule | None = None) -> CleanedLoans:
    """Build the cleaning stages lazily; learns the rules first unless some are given."""
    if rule is None:
        rule = fit_rules(raw)
    status_filtered = cleaning.exclude_open_statuses(tables.spread(raw))
    conformed = derive_model_columns(status_filtered, rule)
    imputed = impute_region_fills(conformed, None if rule.fills is None else rule.fills_frame(raw.sparkSession))
    complete = cleaning.drop_incomplete(imputed)
    cleaned = cleaning.filter_upper_bounds(complete)
    return CleanedLoans(status_filtered, conformed, imputed, complete, cleaned, rule)


def curate_projection(cleaned: DataFrame) -> DataFrame:
    """Stage 8: the key, label, region, parsed issue month and the served features."""
    cols = []
    for c in domain.CURATED_COLUMNS:
        if c == "issue_d":
            cols.append(parsing.parse_month("issue_d").alias("issue_d"))
        else:
            cols.append(F.col(c))
    return cleaned.select(*cols)


def split_by_date(curated: DataFrame, column: str = "issue_d",
                  cutoff: str = domain.HISTORY_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """History is on or before ``cutoff``, holdout after it; a NULL date is in neither."""
    c = F.col(column)
    cut = F.lit(cutoff).cast("date")
    return curated.filter(c <= cut), curated.filter(c > cut)


@dataclass
class PrepareOutputs:
    complete: str
    curated: str
    history: str
    holdout: str
    stage_counts: str
    sparse_rule: str
    cast_failures: str
    counts: dict[str, int]


STAGES = ("raw", "status_filtered", "complete", "curated", "curated_bad", "history", "holdout")
WITHIN_LIMITS = "within_limits"


def run_prepare(spark: SparkSession, export: str | DataFrame, out_dir: str, rule: SparseRule | None = None) -> PrepareOutputs:
    """Run the prepare job on an export (a path or rows) and publish its tables under ``out_dir``.

    The complete rows (after fills and row removal, before the outlier
    limits) are written once, with a ``within_limits`` flag.  That write cuts
    the lineage: the curated, history and holdout tables and every stage
    count are then read from it with column-pruned scans instead of
    recomputing the cleaning.  Writes ``complete``, ``curated``, ``history``,
    ``holdout``, ``stage_counts``, ``sparse_rule`` (the fitted kept-column
    list) and ``cast_failures``.
    """
    raw = tables.read_parquet(spark, export, schemas.LOAN_HISTORY) if isinstance(export, str) else export
    if rule is None:
        rule = fit_rules(raw)
    raw_rows, filtered_rows = rule.raw_rows, rule.filtered_rows
    if raw_rows is None or filtered_rows is None:
        # A stored rule is reused without refitting; the two first stage counts then come
        # from one narrow aggregation over the status column.
        r = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(_finished()).alias("filtered")).collect()[0]
        raw_rows, filtered_rows = r["raw"], r["filtered"]
    cl = clean_loans(raw, rule)
    base = out_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in
             ("complete", "curated", "history", "holdout", "stage_counts", "sparse_rule", "cast_failures")}

    tables.write_parquet(rule.to_frame(spark).coalesce(1), paths["sparse_rule"], mode="overwrite")
    limits = cleaning.upper_bounds_condition()
    with session.many_columns(spark):
        tables.write_parquet(cl.complete.withColumn(WITHIN_LIMITS, F.coalesce(limits, F.lit(False))),
                             paths["complete"], mode="overwrite")

    complete = tables.read_parquet(spark, paths["complete"])
    cleaned = complete.filter(F.col(WITHIN_LIMITS)).drop(WITHIN_LIMITS)
    tables.write_parquet(curate_projection(cleaned), paths["curated"], mode="overwrite")

    curated = tables.read_parquet(spark, paths["curated"])
    history, holdout = split_by_date(curated)
    tables.write_parquet(history, paths["history"], mode="overwrite")
    tables.write_parquet(holdout, paths["holdout"], mode="overwrite")

    flag = F.col(WITHIN_LIMITS)
    c = complete.agg(F.count(F.lit(1)).alias("complete"), F.count_if(flag).alias("curated"),
                     F.count_if(flag & (F.col(domain.LABEL) == 0)).alias("curated_bad")).collect()[0]
    cut = F.lit(domain.HISTORY_CUTOFF).cast("date")
    s = curated.agg(F.count_if(F.col("issue_d") <= cut).alias("history"),
                    F.count_if(F.col("issue_d") > cut).alias("holdout")).collect()[0]
    counts = {"raw": raw_rows, "status_filtered": filtered_rows, **c.asDict(), **s.asDict()}
    stage_rows = [(st, int(counts[st])) for st in STAGES]
    tables.write_parquet(spark.createDataFrame(stage_rows, "stage string, row_count long").coalesce(1),
                         paths["stage_counts"], mode="overwrite")
    if rule.cast_failures is not None:
        failures = spark.createDataFrame(rule.cast_failures, "column_name string, n_present long, n_failed long")
    else:
        failures = cleaning.cast_failures(raw)
    tables.write_parquet(failures.coalesce(1), paths["cast_failures"], mode="overwrite")
    return PrepareOutputs(counts=counts, **paths)


def cleaned_table(spark: SparkSession, out: PrepareOutputs) -> DataFrame:
    """The published cleaned loans (complete and within the limits), with every column they carry."""
    return tables.read_parquet(spark, out.complete).filter(F.col(WITHIN_LIMITS)).drop(WITHIN_LIMITS)
