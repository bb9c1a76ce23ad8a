"""Cleaning operators: filters, column pruning, lenient casts and group fills.

Each operator is a DataFrame -> DataFrame transformation.  Operators whose
result decides the schema of the next plan (the sparse-column rule) run one
aggregation whose single result row is sized by the column count, never by the
row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import domain
from lendwise.functions import parsing


def exclude_values(df: DataFrame, column: str, values: Iterable[str], drop_null: bool = True) -> DataFrame:
    """Remove rows whose ``column`` exactly equals one of ``values`` (and NULLs when asked)."""
    c = F.col(column)
    keep = ~c.isin(*values)
    if drop_null:
        keep = c.isNotNull() & keep
    else:
        keep = c.isNull() | keep
    return df.filter(keep)


def exclude_open_statuses(df: DataFrame, column: str = "loan_status") -> DataFrame:
    """Keep finished loans: drop NULL, 'Current' and 'Oct-2015' statuses (exact match)."""
    return exclude_values(df, column, domain.OPEN_STATUSES)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_fraction_row(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``__rows`` plus, per column, the share of NULL values (NaN is a value)."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.avg(F.col(_quoted(c)).isNull().cast("double")).alias(c) for c in cols]
    return df.agg(*aggs)


def null_fractions(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``column_name, null_fraction`` computed in one pass over ``df``."""
    cols = list(columns or df.columns)
    wide = null_fraction_row(df, cols).drop("__rows")
    return wide.unpivot([], cols, "column_name", "null_fraction")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``column_name, null_count`` (NaN is not NULL), in one pass."""
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(_quoted(c)).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "null_count")


def sparse_columns(fractions: Mapping[str, float | None], threshold: float = domain.SPARSE_THRESHOLD) -> list[str]:
    """Columns whose NULL share is strictly above ``threshold``."""
    return [c for c, f in fractions.items() if f is not None and f > threshold]


def fit_sparse_rule(df: DataFrame, threshold: float = domain.SPARSE_THRESHOLD) -> tuple[dict[str, float | None], int]:
    """Measure NULL shares of every column; returns (fractions, row count).

    The result is a single row sized by the column count.  Keep the derived
    kept-column list as fitted state: later batches must not recompute it.
    """
    row = null_fraction_row(df).collect()[0].asDict()
    n = row.pop("__rows")
    return row, n


def drop_sparse(df: DataFrame, threshold: float = domain.SPARSE_THRESHOLD) -> tuple[DataFrame, dict[str, float | None]]:
    """Drop columns with more than ``threshold`` NULLs; returns the frame and the fractions."""
    fractions, _ = fit_sparse_rule(df, threshold)
    return df.drop(*sparse_columns(fractions, threshold)), fractions


def label_outcome(df: DataFrame, status: str = "loan_status") -> DataFrame:
    """Add ``loan_describe_int`` (1 good, 0 bad) and ``loan_describe`` text."""
    return (df.withColumn(domain.LABEL, parsing.outcome_label(status))
              .withColumn("loan_describe", parsing.outcome_text(domain.LABEL)))


def derive_region_and_employment(df: DataFrame) -> DataFrame:
    """Add ``region`` from ``addr_state`` and ``emp_length_int`` from ``emp_length``."""
    return df.withColumns({
        "region": parsing.region_of_state("addr_state"),
        "emp_length_int": parsing.employment_years_int("emp_length"),
    })


def conform(df: DataFrame, doubles: Iterable[str] = domain.DOUBLE_COLUMNS,
            ints: Iterable[str] = domain.INT_COLUMNS) -> DataFrame:
    """Leniently convert numeric text columns in one projection; absent columns are skipped."""
    present = set(df.columns)
    conv: dict[str, Column] = {}
    for c in doubles:
        if c in present:
            conv[c] = parsing.lenient_double(c)
    for c in ints:
        if c in present:
            conv[c] = parsing.lenient_int(c)
    return df.withColumns(conv)


def group_statistics(df: DataFrame, by: str, median_of: Sequence[str] = (), mode_of: Sequence[str] = (),
                     accuracy: int = 10000) -> DataFrame:
    """Per non-NULL group: approximate lower median and most frequent value of columns.

    Both aggregates are partial (map-side) aggregations, so a hot group costs
    no more shuffle than a cold one.  The median's rank error is at most
    ``1 / accuracy`` of the group's value count; the mode ignores NULLs and
    breaks ties toward the smallest value.
    """
    aggs = [F.percentile_approx(c, 0.5, accuracy).alias(f"__median_{c}") for c in median_of]
    aggs += [F.mode(c, True).alias(f"__mode_{c}") for c in mode_of]
    return df.filter(F.col(by).isNotNull()).groupBy(by).agg(*aggs)


def fill_from_groups(df: DataFrame, stats: DataFrame, by: str, median_of: Sequence[str] = (),
                     mode_of: Sequence[str] = (), bounded_groups: bool = True) -> DataFrame:
    """Fill NULLs of each column with its group's statistic; rows with a NULL group stay NULL.

    ``bounded_groups`` declares that the group key has a small fixed domain
    (for regions: five values), which makes broadcasting the statistics safe.
    Without it the join is left to the planner and adaptive execution.
    """
    side = F.broadcast(stats) if bounded_groups else stats
    joined = df.join(side, on=by, how="left")
    fills = {c: F.coalesce(F.col(c), F.col(f"__median_{c}")) for c in median_of}
    fills.update({c: F.coalesce(F.col(c), F.col(f"__mode_{c}")) for c in mode_of})
    helper = [f"__median_{c}" for c in median_of] + [f"__mode_{c}" for c in mode_of]
    return joined.withColumns(fills).drop(*helper).select(*df.columns)


def impute_median(df: DataFrame, column: str, by: str, accuracy: int = 10000, bounded_groups: bool = True) -> DataFrame:
    """Fill NULL ``column`` with the approximate lower median of its ``by`` group."""
    stats = group_statistics(df, by, median_of=[column], accuracy=accuracy)
    return fill_from_groups(df, stats, by, median_of=[column], bounded_groups=bounded_groups)


def impute_mode(df: DataFrame, column: str, by: str, count_nulls: bool = False, bounded_groups: bool = True) -> DataFrame:
    """Fill NULL ``column`` with its ``by`` group's most frequent value.

    By default NULL is not a candidate and ties go to the smallest value.  With
    ``count_nulls`` NULL competes as a value, so a group whose most frequent
    value is NULL keeps its NULLs.
    """
    if not count_nulls:
        stats = group_statistics(df, by, mode_of=[column])
        return fill_from_groups(df, stats, by, mode_of=[column], bounded_groups=bounded_groups)
    counts = df.filter(F.col(by).isNotNull()).groupBy(by, column).count()
    best = (counts.groupBy(by)
            .agg(F.min_by(F.col(column), F.struct(-F.col("count"), F.col(column).isNotNull(), F.col(column)))
                 .alias(f"__mode_{column}")))
    return fill_from_groups(df, best, by, mode_of=[column], bounded_groups=bounded_groups)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a NULL in any column, or NaN in any floating column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def upper_bounds_condition(limits: Mapping[str, float] = domain.UPPER_LIMITS) -> Column:
    """True when every limited column is at or below its inclusive limit (NULL when one is NULL)."""
    cond = F.lit(True)
    for c, limit in limits.items():
        cond = cond & (F.col(c) <= F.lit(limit))
    return cond


def filter_upper_bounds(df: DataFrame, limits: Mapping[str, float] = domain.UPPER_LIMITS) -> DataFrame:
    """Keep rows at or below every inclusive upper limit; a NULL in a limited column removes the row."""
    return df.filter(upper_bounds_condition(limits))


def columns_of_type(df: DataFrame, types: Iterable[type]) -> list[str]:
    """Names of the columns whose Spark type is one of ``types``."""
    wanted = tuple(types)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]


NUMERIC_TYPES = (T.IntegerType, T.DoubleType)


def conversion_specs(columns: Iterable[str], doubles: Iterable[str] = domain.DOUBLE_COLUMNS,
                     ints: Iterable[str] = domain.INT_COLUMNS) -> list[tuple[str, Column]]:
    """(column, lenient conversion) for every convertible column present, doubles first."""
    present = set(columns)
    specs = [(c, parsing.lenient_double(c)) for c in doubles if c in present]
    specs += [(c, parsing.lenient_int(c)) for c in ints if c in present]
    return specs


def cast_failures(raw: DataFrame, doubles: Iterable[str] = domain.DOUBLE_COLUMNS,
                  ints: Iterable[str] = domain.INT_COLUMNS) -> DataFrame:
    """Per converted column: present raw values, and those the lenient conversion turns to NULL.

    One aggregation over the raw rows; the result has one row per column.
    """
    specs = conversion_specs(raw.columns, doubles, ints)
    aggs = []
    for c, conv in specs:
        aggs.append(F.count(F.col(c)).alias(f"{c}__present"))
        aggs.append(F.count_if(F.col(c).isNotNull() & conv.isNull()).alias(f"{c}__failed"))
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__present").alias("n_present"),
                     F.col(f"{c}__failed").alias("n_failed")) for c, _ in specs]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
