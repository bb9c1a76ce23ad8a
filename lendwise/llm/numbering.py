"""Running totals within groups of any size.

A window over a group runs in one task, however large the group is.  Here a
group's rows are first dealt over many parts by a hash; each part knows the
total of the parts before it, so the window only covers one part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group's rows are dealt over.
PARTS = 1024


def total_before(rows: DataFrame, group: str, value: Column, key: Column, name: str) -> DataFrame:
    """Add the column ``name``: the sum of ``value`` over the rows before this one in its group.

    ``group`` names a column without nulls.  The order within a group is that of
    a hash of ``key``, then ``key``; rows with equal keys come in any order.
    """
    part, own, earlier = f"__{name}_part", f"__{name}_own", f"__{name}_earlier"
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")).withColumn(own, value)
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, part).agg(F.sum(own).alias(earlier))
               .select(group, part, F.coalesce(F.sum(earlier).over(before), F.lit(0)).alias(earlier)))
    within = Window.partitionBy(group, part).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(offsets, [group, part])
            .withColumn(name, F.col(earlier) + F.coalesce(F.sum(own).over(within), F.lit(0)))
            .drop(part, own, earlier))
