"""Running totals in sort order, spread over as many tasks as the rows need.

A window over a group runs in one task, however large the group.  Here the rows are
dealt by ranges of the sort order first; each range knows the totals of those before it,
so a window only covers one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise import session
from lendwise.sources import tables


def totals_before(rows: DataFrame, by: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Add ``before_<value>``: the sum of each value over the rows of the group with a smaller ``order``.

    ``by`` and ``order`` tell the rows apart and hold no NULL; count equal rows first.
    """
    path = session.work_path(rows.sparkSession, "ranges")
    # Written once, so that a row's range is the same whenever it is read.
    tables.write_parquet(rows.repartitionByRange(*by, order).withColumn("__range", F.spark_partition_id()), path)
    dealt = tables.read_parquet(rows.sparkSession, path)
    earlier = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(*by, "__range").agg(*[F.sum(v).alias(f"__sum_{v}") for v in values]).select(
        *by, "__range", *[F.coalesce(F.sum(f"__sum_{v}").over(earlier), F.lit(0)).alias(f"__offset_{v}") for v in values])
    placed = dealt.join(ranges, [*by, "__range"])
    return placed.select(*rows.columns, *[
        (F.col(f"__offset_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"before_{v}") for v in values])
