"""Sparse-vector column expressions.

Examples are stored as parallel arrays ``indices`` / ``vals`` plus a declared width
``size``. These helpers normalise them (zeros dropped, indices ascending), expand them
to dense arrays and turn them into MLlib vectors, all as JVM-side SQL expressions so
that they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def sorted_entries(indices: str = "indices", vals: str = "vals") -> Column:
    """array<struct<i, v>> of the non-zero entries, ascending by index."""
    zipped = F.arrays_zip(F.col(indices).alias("i"), F.col(vals).alias("v"))
    return F.array_sort(F.filter(zipped, lambda e: e["v"] != F.lit(0.0)))


def normalise(df: DataFrame, indices: str = "indices", vals: str = "vals") -> DataFrame:
    """Replace indices/vals by the non-zero entries in ascending index order.

    -0.0 compares equal to 0.0 and is dropped as a zero. Rows that are already
    ascending without zeros (the usual case) pass through compiled checks only.
    """
    tmp = "__entries"
    clean = F.expr(f"NOT array_contains({vals}, 0D) AND {indices} = array_sort({indices})")
    return (
        df.withColumn("__clean", clean)
        .withColumn(tmp, F.when(~F.col("__clean"), sorted_entries(indices, vals)))
        .withColumn(indices, F.when(F.col("__clean"), F.col(indices)).otherwise(F.expr(f"transform({tmp}, e -> e.i)")))
        .withColumn(vals, F.when(F.col("__clean"), F.col(vals)).otherwise(F.expr(f"transform({tmp}, e -> e.v)")))
        .drop(tmp, "__clean")
    )


def dense_array(size: str = "size", indices: str = "indices", vals: str = "vals") -> Column:
    """Dense array<double> of width ``size`` from ascending sparse entries, in O(size)."""
    return F.expr(
        f"concat(flatten(transform({indices}, (x, k) -> concat("
        f"array_repeat(0D, x - IF(k = 0, -1, {indices}[k - 1]) - 1), array({vals}[k])))), "
        f"array_repeat(0D, {size} - IF(size({indices}) = 0, 0, {indices}[size({indices}) - 1] + 1)))"
    )


def squared_norm(vals: str = "vals") -> Column:
    return F.expr(f"aggregate({vals}, 0D, (acc, v) -> acc + v * v)")


def compact(df: DataFrame, size: int, column: str = "features") -> DataFrame:
    """MLlib vectors of this width, dense where that takes less memory, sparse elsewhere."""
    sized = VectorSizeHint(inputCol=column, size=size, handleInvalid="error").transform(df).withColumnRenamed(column, "__stored")
    return VectorAssembler(inputCols=["__stored"], outputCol=column).transform(sized).drop("__stored")


def stored_vector(size: str | int, indices: str = "indices", vals: str = "vals") -> Column:
    """Sparse entries in the form in which MLlib vectors are stored; :func:`read_vectors` reads them as such."""
    width = F.lit(size) if isinstance(size, int) else F.col(size)
    return F.struct(F.lit(0).cast("tinyint").alias("type"), width.cast("int").alias("size"), F.col(indices).alias("indices"), F.col(vals).alias("values"))


def read_vectors(spark: SparkSession, path: str, column: str = "features") -> DataFrame:
    """A Parquet table whose stored vectors are read as MLlib vectors, without expanding them."""
    fields = spark.read.parquet(path).schema.fields
    schema = StructType([StructField(f.name, VectorUDT()) if f.name == column else f for f in fields])
    return spark.read.schema(schema).parquet(path)


def entries(column: str) -> Column:
    """The entries of an MLlib vector as ``struct<indices, vals>``, without expanding sparse ones."""
    stored = F.unwrap_udt(F.col(column))
    places = F.when(stored["type"] == 0, stored["indices"]).otherwise(F.sequence(F.lit(0), F.size(stored["values"]) - 1))
    return F.struct(places.alias("indices"), stored["values"].alias("vals"))
