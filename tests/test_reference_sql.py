"""Queries with an exact definition agree with independent DuckDB SQL."""

import os

import duckdb
import pytest

from tests.compare import assert_same
from vela.plans import queries as q
from vela.plans import reference_sql as ref

# Scale folder to compare at; the odd copy (nulls, repeated rows and keys) works too.
SF = os.environ.get("REFERENCE_SF", "sf0.01")
TABLES = ["datasets", "examples", "feature_names", "label_names", "svm_files", "svm_lines"]

CASES = [
    ("invalid_examples", q.invalid_examples, ref.INVALID_EXAMPLES),
    ("train_test_split", q.train_test_split, ref.TRAIN_TEST_SPLIT),
    ("split_counts", q.split_counts, ref.SPLIT_COUNTS),
    ("label_index_fit", q.label_index_fit, ref.LABEL_DICTIONARY),
    ("label_index_apply", q.label_index_apply, ref.LABEL_INDEX_APPLY),
    ("label_decode", q.label_decode, ref.LABEL_DECODE),
    ("preview_rows", q.preview_rows, ref.PREVIEW_ROWS),
    ("split_class_coverage", q.split_class_coverage, ref.SPLIT_CLASS_COVERAGE),
    ("bayes_fit", q.bayes_fit, ref.NAIVE_BAYES_MODEL),
    ("bayes_predict", q.bayes_predict, ref.NAIVE_BAYES_PREDICTIONS),
    ("bayes_job", q.bayes_job, ref.NAIVE_BAYES_JOB),
    ("bayes_top_features", q.bayes_top_features, ref.NAIVE_BAYES_TOP_FEATURES),
    ("duplicate_examples", q.duplicate_examples, ref.DUPLICATE_EXAMPLES),
    ("late_examples", q.late_examples, ref.LATE_EXAMPLES),
    ("dataset_profile", q.dataset_profile, ref.DATASET_PROFILE),
    ("label_distribution", q.label_distribution, ref.LABEL_DISTRIBUTION),
    ("feature_stats", q.feature_stats, ref.FEATURE_STATS),
    ("approx_top_terms", q.approx_top_terms, ref.TOP_TERMS),
    ("conflicting_labels", q.conflicting_labels, ref.CONFLICTING_LABELS),
    ("file_reconcile", q.file_reconcile, ref.FILE_RECONCILE),
    ("redelivered_files", q.redelivered_files, ref.REDELIVERED_FILES),
]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{SF}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, duck, name, query, sql):
    got = query(spark, f"{data_dir}/{SF}")
    expected = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert got.columns == cols, f"{name}: columns {got.columns} != {cols}"
    assert_same(got.collect(), expected)
