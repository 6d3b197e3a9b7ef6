"""Running totals in the order of a key, over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Every row with sums over the rows before it in its group, and over the whole group.

    ``sums`` maps a name to the SQL expression that is summed: ``n`` gives the columns
    ``n_before`` and ``n_total``. Groups and keys may be null, which counts as a value and
    comes first. Rows that are equal in group and order follow each other in any order.

    Rows are dealt into ranges of the key and ordered inside each, so no task holds a whole
    group. Only one row a range and group is compared with those of other ranges.
    """
    dealt = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy("_range", *group).agg(*[F.sum(F.expr(e)).alias(n) for n, e in sums.items()])
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_range").alias("_part"),
        *[F.col(g).alias(f"_group_{i}") for i, g in enumerate(group)],
        *[F.sum(n).over(earlier).alias(f"_earlier_{n}") for n in sums],
        *[F.sum(n).over(whole).alias(f"{n}_total") for n in sums],
    )
    above = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.select("*", *[F.sum(F.expr(e)).over(above).alias(f"_above_{n}") for n, e in sums.items()])
    same = F.col("_range") == F.col("_part")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_group_{i}"))
    zero = F.lit(0)
    before = [(F.coalesce(f"_earlier_{n}", zero) + F.coalesce(f"_above_{n}", zero)).alias(f"{n}_before") for n in sums]
    return inside.join(parts, same).select(*rows.columns, *before, *[f"{n}_total" for n in sums])
