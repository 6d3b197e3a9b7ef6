"""The row that follows each row in the order of an id, over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 100_000


def followers(rows: DataFrame, key: str) -> DataFrame:
    """The rows with ``next_id``: the largest smaller key, or the largest of all for the smallest.

    Rows without a key are left out. Rows are dealt into ranges of the key and ordered
    inside each; only one row a range is compared with the other ranges.
    """
    rows = rows.where(F.col(key).isNotNull())
    ranges = max(1, rows.count() // ROWS_PER_RANGE)
    dealt = rows.repartitionByRange(ranges, key).withColumn("range", F.spark_partition_id()).checkpoint()
    ends = dealt.groupBy("range").agg(F.max(key).alias("first"))
    before = Window.orderBy("range")
    ends = ends.select("range", F.coalesce(F.lag("first").over(before), F.max("first").over(Window.partitionBy())).alias("entry"))
    inside = dealt.withColumn("next_id", F.lag(key).over(Window.partitionBy("range").orderBy(key)))
    return inside.join(F.broadcast(ends), "range").withColumn("next_id", F.coalesce("next_id", "entry")).drop("range", "entry")
