"""Data-quality and profiling operators over the examples table.

All are grouped aggregations with map-side partial aggregation. Per-feature
statistics aggregate only the stored non-zero entries and account for the absent
(zero) entries arithmetically (moments are combined with the numerically stable
parallel formula), so a sparse table is never densified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vela.functions.labels import normalised_label
from vela.operators.prepare import distinct_examples, top_rows_per_group


def _zero():
    return F.lit(0).cast("bigint")


def _entries(usable: DataFrame) -> DataFrame:
    """(dataset_id, feature_index, value) for every stored non-zero entry."""
    return usable.select("dataset_id", F.explode(F.arrays_zip("indices", "vals")).alias("e")).select(
        "dataset_id", F.col("e.indices").alias("feature_index"), (F.col("e.vals") + F.lit(0.0)).alias("value")
    )


def _feature_grid(usable_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """(dataset_id, n, feature_index) for every feature of data sets with usable rows."""
    return usable_counts.join(F.broadcast(catalog.select("dataset_id", "n_features")), "dataset_id").select(
        "dataset_id", "n", F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)).alias("feature_index")
    )


def dataset_profile(examples: DataFrame, usable: DataFrame, catalog: DataFrame) -> DataFrame:
    raw = examples.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("example_id").alias("n_examples")
    )
    use = usable.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_usable"),
        F.count("label").alias("n_labelled"),
        F.count_distinct("label").alias("n_labels"),
        F.avg(F.size("indices")).alias("avg_nnz"),
        F.max(F.array_max("indices")).alias("max_index"),
    )
    return (
        catalog.select("dataset_id", "n_features")
        .join(raw, "dataset_id", "left")
        .join(use, "dataset_id", "left")
        .select(
            "dataset_id",
            F.coalesce("n_rows", _zero()).alias("n_rows"),
            F.coalesce("n_examples", _zero()).alias("n_examples"),
            F.coalesce("n_usable", _zero()).alias("n_usable"),
            F.coalesce("n_labelled", _zero()).alias("n_labelled"),
            F.coalesce("n_labels", _zero()).alias("n_labels"),
            "avg_nnz",
            (F.col("avg_nnz") / F.col("n_features")).alias("density"),
            F.col("max_index").cast("int").alias("max_index"),
        )
    )


def label_distribution(usable: DataFrame, label_names: DataFrame) -> DataFrame:
    counts = usable.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("n"))
    names = (
        label_names.select("dataset_id", normalised_label("label"), "label_name")
        .dropDuplicates(["dataset_id", "label"])
        .withColumn("declared", F.lit(True))
    )
    w = Window.partitionBy("dataset_id")
    return counts.join(names, ["dataset_id", "label"], "left").select(
        "dataset_id",
        "label",
        "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        "label_name",
        F.coalesce("declared", F.lit(False)).alias("declared"),
    )


def feature_stats(usable: DataFrame, catalog: DataFrame) -> DataFrame:
    n_per = usable.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    per = _entries(usable).groupBy("dataset_id", "feature_index").agg(
        F.count(F.lit(1)).alias("nnz"),
        F.avg("value").alias("m1"),
        F.var_pop("value").alias("v1"),
        F.min("value").alias("mn"),
        F.max("value").alias("mx"),
    )
    g = _feature_grid(n_per, catalog).join(per, ["dataset_id", "feature_index"], "left")
    nnz = F.coalesce("nnz", _zero())
    m1 = F.coalesce("m1", F.lit(0.0))
    n = F.col("n")
    mean = m1 * nnz / n
    has_zero = nnz < n
    # Non-zero entries and the block of absent zeros combined with the parallel
    # variance formula: M2 = M2_nonzero + nnz * zeros / n * mean_nonzero^2.
    m2 = F.coalesce(F.col("v1") * nnz, F.lit(0.0)) + nnz * (n - nnz) / n * m1 * m1
    var = F.greatest(F.lit(0.0), m2 / (n - 1))
    return g.select(
        "dataset_id",
        F.col("feature_index").cast("int"),
        "n",
        nnz.alias("n_nonzero"),
        mean.alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(var)).alias("stddev"),
        F.when(F.col("mn").isNull(), F.lit(0.0)).when(has_zero, F.least("mn", F.lit(0.0))).otherwise(F.col("mn")).alias("min"),
        F.when(F.col("mx").isNull(), F.lit(0.0)).when(has_zero, F.greatest("mx", F.lit(0.0))).otherwise(F.col("mx")).alias("max"),
    )


QUANTILES = (0.25, 0.5, 0.75)
# Percentile grid over the non-zero values and the sketch accuracy; together they keep
# the rank error below 0.3% of the rows.
_GRID = [i / 200 for i in range(201)]
_ACCURACY = 10000


def approx_feature_quantiles(usable: DataFrame, catalog: DataFrame, qs=QUANTILES) -> DataFrame:
    """Approximate quartiles with absent entries as zeros.

    Sorted values are negatives, then zeros, then positives. The target rank falls in
    one block; in the zero block the answer is 0.0, otherwise it is a quantile of the
    stored non-zero values at the rank shifted past the zeros, read from one
    percentile sketch per feature.
    """
    n_per = usable.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    per = _entries(usable).groupBy("dataset_id", "feature_index").agg(
        F.count(F.lit(1)).alias("nnz"),
        F.count(F.when(F.col("value") < 0, 1)).alias("neg"),
        F.percentile_approx("value", _GRID, _ACCURACY).alias("grid"),
    )
    g = _feature_grid(n_per, catalog).join(per, ["dataset_id", "feature_index"], "left")
    g = g.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    nnz = F.coalesce("nnz", _zero())
    neg = F.coalesce("neg", _zero())
    zeros = F.col("n") - nnz
    r = F.col("q") * F.col("n")
    q_neg = r / nnz
    q_pos = (r - zeros) / nnz
    pick = lambda qq: F.col("grid")[F.least(F.lit(200), F.greatest(F.lit(0), F.round(qq * 200).cast("int")))]
    neg_val = F.when((pick(q_neg) > 0) & (zeros > 0), F.lit(0.0)).otherwise(pick(q_neg))
    pos_val = F.when((pick(q_pos) < 0) & (zeros > 0), F.lit(0.0)).otherwise(pick(q_pos))
    value = (
        F.when(nnz == 0, F.lit(0.0))
        .when(r < neg, neg_val)
        .when((r <= neg + zeros) & (zeros > 0), F.lit(0.0))
        .otherwise(pos_val)
    )
    return g.select("dataset_id", F.col("feature_index").cast("int"), "q", value.alias("value"))


def duplicate_examples(examples: DataFrame) -> DataFrame:
    return (
        examples.groupBy("example_id")
        .agg(F.min("dataset_id").alias("dataset_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def conflicting_labels(usable: DataFrame) -> DataFrame:
    """Identical vectors (as sets of non-zero entries) carrying different labels."""
    lab = usable.where(F.col("label").isNotNull())
    return (
        lab.groupBy("dataset_id", "indices", "vals")
        .agg(
            F.min("example_id").alias("first_example_id"),
            F.count(F.lit(1)).alias("n_examples"),
            F.array_sort(F.collect_set("label")).alias("labels"),
        )
        .where(F.size("labels") >= 2)
        .select("dataset_id", "first_example_id", "n_examples", "labels")
    )


def utc_date(col: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_micros({col}) / 86400000000D) AS INT))")


def late_examples(examples: DataFrame, late_hours: float = 24.0) -> DataFrame:
    delay_h = (F.unix_micros("loaded_at") - F.unix_micros("observed_at")) / F.lit(3.6e9)
    return (
        distinct_examples(examples)
        .select("dataset_id", utc_date("observed_at").alias("observed_date"), delay_h.alias("d"))
        .groupBy("dataset_id", "observed_date")
        .agg(
            F.count(F.lit(1)).alias("n_examples"),
            F.count(F.when(F.col("d") > late_hours, 1)).alias("n_late"),
            F.max("d").alias("max_delay_hours"),
        )
    )


def approx_distinct_vectors(usable: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct vectors; 0.5% standard error keeps it within 2%."""
    return usable.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_usable"),
        F.approx_count_distinct(F.xxhash64("indices", "vals"), rsd).cast("double").alias("distinct_estimate"),
    )


def top_terms(usable: DataFrame, m: int = 20) -> DataFrame:
    """The ``m`` features with the largest total value per data set.

    Totals are exact: the key space is the data set's features, so one grouped sum
    with map-side combining is cheaper than any sketch and has no error.
    """
    totals = _entries(usable).groupBy("dataset_id", "feature_index").agg(F.sum("value").alias("total"))
    return top_rows_per_group(
        totals, ["dataset_id"], [F.col("total").desc(), F.col("feature_index").asc()], m
    ).select("dataset_id", "rank", F.col("feature_index").cast("int"), "total")


def vector_index(usable: DataFrame, catalog: DataFrame, max_categories: int = 20) -> DataFrame:
    """Low-cardinality features and a category code per distinct value.

    A cheap cardinality sketch first drops features with clearly too many values, so
    the exact per-value grouping only runs for candidate features.
    """
    n_per = usable.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    entries = _entries(usable)
    per = entries.groupBy("dataset_id", "feature_index").agg(
        F.count(F.lit(1)).alias("nnz"), F.approx_count_distinct("value", 0.01).alias("est")
    )
    grid = _feature_grid(n_per, catalog).join(per, ["dataset_id", "feature_index"], "left")
    cands = grid.where(F.coalesce("est", _zero()) <= max_categories * 2 + 5).select(
        "dataset_id", "feature_index", "n", F.coalesce("nnz", _zero()).alias("nnz")
    )
    values = entries.join(cands.select("dataset_id", "feature_index"), ["dataset_id", "feature_index"], "left_semi")
    distinct_nz = values.groupBy("dataset_id", "feature_index", "value").count().select(
        "dataset_id", "feature_index", "value"
    )
    zeros = cands.where(F.col("nnz") < F.col("n")).select("dataset_id", "feature_index", F.lit(0.0).alias("value"))
    all_vals = distinct_nz.unionByName(zeros)
    w_count = Window.partitionBy("dataset_id", "feature_index")
    w_order = Window.partitionBy("dataset_id", "feature_index").orderBy(
        F.when(F.col("value") == 0, 0).otherwise(1), F.col("value")
    )
    return (
        all_vals.withColumn("k", F.count(F.lit(1)).over(w_count))
        .where(F.col("k") <= max_categories)
        .select(
            "dataset_id",
            F.col("feature_index").cast("int"),
            "value",
            (F.row_number().over(w_order) - 1).cast("int").alias("category"),
        )
    )
