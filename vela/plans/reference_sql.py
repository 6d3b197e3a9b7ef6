"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each constant computes one named query over the tables registered as views under
their own names (``examples``, ``datasets``, ``label_names``, ``feature_names``,
``svm_files``, ``svm_lines``). They are written independently of the Spark code and
serve as its test: the same validation rules, keyed split (seed 1), label
dictionary and closed-form Naive Bayes, in another engine.
"""

# Shared steps: one row per example_id, the first broken rule, usable rows with their
# normalised label and keyed part, the label dictionary and the non-zero entries.
_BASE = """
ex AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY example_id ORDER BY loaded_at) AS rn FROM examples
  ) WHERE rn = 1
),
chk AS (
  SELECT ex.*, d.kind, d.n_features,
    CASE
      WHEN len(ex.indices) <> len(ex.vals) THEN 'length_mismatch'
      WHEN len(list_filter(ex.indices, lambda i: i IS NULL OR i < 0 OR i >= ex.size)) > 0 THEN 'index_out_of_range'
      WHEN len(list_distinct(ex.indices)) <> len(ex.indices) THEN 'repeated_index'
      WHEN len(list_filter(ex.vals, lambda v: v IS NULL OR isnan(v) OR isinf(v))) > 0 THEN 'non_finite'
      WHEN d.kind = 'count' AND len(list_filter(ex.vals, lambda v: v < 0)) > 0 THEN 'negative_count'
    END AS reason
  FROM ex LEFT JOIN datasets d USING (dataset_id)
),
usable AS (
  SELECT example_id, dataset_id, kind, n_features, label + 0.0 AS label, size, indices, vals,
    CASE WHEN ('0x' || substr(md5('1:' || CAST(example_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
         THEN 'train' ELSE 'test' END AS part
  FROM chk WHERE reason IS NULL
),
lab AS (
  SELECT dataset_id, label, count(*) AS n FROM usable WHERE label IS NOT NULL GROUP BY ALL
),
dict AS (
  SELECT dataset_id, label, n,
    CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER) AS label_index
  FROM lab
),
ent AS (
  SELECT example_id, dataset_id, label, part, kind, unnest(indices) AS i, unnest(vals) + 0.0 AS v FROM usable
),
nz AS (SELECT * FROM ent WHERE v <> 0)
"""


def _with(body: str, extra: str = "") -> str:
    return "WITH " + _BASE + ("," + extra if extra else "") + "\n" + body


INVALID_EXAMPLES = _with("SELECT example_id, dataset_id, reason FROM chk WHERE reason IS NOT NULL")

TRAIN_TEST_SPLIT = _with("SELECT example_id, dataset_id, part FROM usable")

SPLIT_COUNTS = _with(
    """SELECT dataset_id, count(*) AS n_rows,
         count(*) FILTER (WHERE part = 'train') AS n_train,
         count(*) FILTER (WHERE part = 'test') AS n_test
       FROM usable GROUP BY dataset_id"""
)

LABEL_DICTIONARY = _with("SELECT dataset_id, label, n, label_index FROM dict")

LABEL_INDEX_APPLY = _with(
    "SELECT u.example_id, u.dataset_id, u.label, d.label_index FROM usable u JOIN dict d USING (dataset_id, label)"
)

LABEL_DECODE = _with(
    """SELECT d.dataset_id, d.label_index, d.label, ln.label_name
       FROM dict d LEFT JOIN (SELECT DISTINCT dataset_id, label + 0.0 AS label, label_name FROM label_names) ln
       USING (dataset_id, label)"""
)

PREVIEW_ROWS = _with(
    """SELECT dataset_id, CAST(rank AS INTEGER) AS rank, example_id, label,
         coalesce(ix, []::INTEGER[]) AS indices, coalesce(vx, []::DOUBLE[]) AS vals
       FROM (
         SELECT u.dataset_id, u.example_id, u.label,
           row_number() OVER (PARTITION BY u.dataset_id ORDER BY u.example_id) AS rank, e.ix, e.vx
         FROM usable u LEFT JOIN (
           SELECT example_id, list(i ORDER BY i) AS ix, list(v ORDER BY i) AS vx FROM nz GROUP BY example_id
         ) e USING (example_id)
       ) WHERE rank <= 20"""
)

SPLIT_CLASS_COVERAGE = _with(
    """SELECT u.dataset_id, u.label, d.label_index,
         count(*) FILTER (WHERE part = 'train') AS n_train,
         count(*) FILTER (WHERE part = 'test') AS n_test,
         CASE WHEN count(*) FILTER (WHERE part = 'train') = 0 THEN 'train'
              WHEN count(*) FILTER (WHERE part = 'test') = 0 THEN 'test' END AS missing
       FROM usable u JOIN dict d USING (dataset_id, label) GROUP BY ALL"""
)

_BAYES = """
tr AS (
  SELECT u.*, d.label_index FROM usable u JOIN dict d USING (dataset_id, label)
  WHERE u.part = 'train' AND u.kind = 'count'
),
cls AS (
  SELECT dataset_id, label_index, any_value(n_features) AS nf, count(*) AS n_c FROM tr GROUP BY ALL
),
cls2 AS (
  SELECT *, sum(n_c) OVER (PARTITION BY dataset_id) AS big_n, count(*) OVER (PARTITION BY dataset_id) AS big_c FROM cls
),
trent AS (SELECT dataset_id, label_index, unnest(indices) AS i, unnest(vals) AS v FROM tr),
scj AS (SELECT dataset_id, label_index, i, sum(v) AS s FROM trent GROUP BY ALL),
sc AS (SELECT dataset_id, label_index, sum(s) AS s_c FROM scj GROUP BY ALL),
grid AS (SELECT dataset_id, label_index, nf, n_c, big_n, big_c, unnest(range(nf)) AS feature_index FROM cls2),
model AS (
  SELECT g.dataset_id, g.label_index, CAST(g.feature_index AS INTEGER) AS feature_index,
    ln((g.n_c + 1.0) / (g.big_n + g.big_c)) AS log_prior,
    ln((coalesce(scj.s, 0) + 1.0) / (coalesce(sc.s_c, 0) + g.nf)) AS log_theta
  FROM grid g
  LEFT JOIN sc ON sc.dataset_id = g.dataset_id AND sc.label_index = g.label_index
  LEFT JOIN scj ON scj.dataset_id = g.dataset_id AND scj.label_index = g.label_index AND scj.i = g.feature_index
),
te AS (
  SELECT u.*, d.label_index FROM usable u JOIN dict d USING (dataset_id, label)
  WHERE u.part = 'test' AND u.kind = 'count'
),
tent AS (SELECT example_id, dataset_id, unnest(indices) AS i, unnest(vals) AS v FROM te),
dots AS (
  SELECT t.example_id, m.label_index, sum(t.v * m.log_theta) AS dot
  FROM tent t JOIN model m ON m.dataset_id = t.dataset_id AND m.feature_index = t.i GROUP BY ALL
),
pri AS (SELECT DISTINCT dataset_id, label_index, log_prior FROM model),
scores AS (
  SELECT te.example_id, te.dataset_id, te.label_index AS truth, pri.label_index AS cls,
    pri.log_prior + coalesce(dots.dot, 0) AS s
  FROM te JOIN pri ON pri.dataset_id = te.dataset_id
  LEFT JOIN dots ON dots.example_id = te.example_id AND dots.label_index = pri.label_index
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY example_id ORDER BY s DESC, cls) AS r,
    max(s) OVER (PARTITION BY example_id) AS smax FROM scores
),
pred AS (
  SELECT example_id, any_value(dataset_id) AS dataset_id, any_value(truth) AS label_index,
    CAST(max(CASE WHEN r = 1 THEN cls END) AS INTEGER) AS prediction,
    1.0 / sum(exp(s - smax)) AS probability
  FROM ranked GROUP BY example_id
)
"""

NAIVE_BAYES_MODEL = _with("SELECT dataset_id, label_index, feature_index, log_prior, log_theta FROM model", _BAYES)

NAIVE_BAYES_PREDICTIONS = _with(
    "SELECT example_id, dataset_id, label_index, prediction, probability FROM pred", _BAYES
)

NAIVE_BAYES_JOB = _with(
    """SELECT c.dataset_id, c.n_rows, c.n_train, c.n_test,
         CASE WHEN c.n_test > 0 THEN a.acc END AS accuracy,
         CASE WHEN c.n_test > 0 THEN 1.0 - a.acc END AS test_error
       FROM (
         SELECT u.dataset_id, count(*) AS n_rows,
           count(*) FILTER (WHERE part = 'train') AS n_train,
           count(*) FILTER (WHERE part = 'test') AS n_test
         FROM usable u JOIN dict d USING (dataset_id, label) WHERE u.kind = 'count' GROUP BY ALL
       ) c
       LEFT JOIN (
         SELECT dataset_id, avg(CASE WHEN prediction = label_index THEN 1.0 ELSE 0.0 END) AS acc FROM pred GROUP BY ALL
       ) a USING (dataset_id)
       WHERE c.n_train > 0""",
    _BAYES,
)

NAIVE_BAYES_TOP_FEATURES = _with(
    """SELECT m.dataset_id, m.label_index, CAST(m.rank AS INTEGER) AS rank, m.feature_index, m.log_theta, f.name
       FROM (
         SELECT *, row_number() OVER (PARTITION BY dataset_id, label_index ORDER BY log_theta DESC, feature_index) AS rank
         FROM model
       ) m
       LEFT JOIN (SELECT DISTINCT dataset_id, feature_index, name FROM feature_names) f USING (dataset_id, feature_index)
       WHERE m.rank <= 10""",
    _BAYES,
)

DUPLICATE_EXAMPLES = """
SELECT example_id, min(dataset_id) AS dataset_id, count(*) AS n_copies
FROM examples GROUP BY example_id HAVING count(*) > 1
"""

LATE_EXAMPLES = _with(
    """SELECT dataset_id, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date,
         count(*) AS n_examples,
         count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(observed_at) > 86400000000) AS n_late,
         max((epoch_us(loaded_at) - epoch_us(observed_at)) / 3600000000.0) AS max_delay_hours
       FROM ex GROUP BY ALL"""
)

DATASET_PROFILE = _with(
    """SELECT d.dataset_id,
         coalesce(r.n_rows, 0) AS n_rows, coalesce(r.n_examples, 0) AS n_examples,
         coalesce(u.n_usable, 0) AS n_usable, coalesce(u.n_labelled, 0) AS n_labelled,
         coalesce(u.n_labels, 0) AS n_labels, u.avg_nnz, u.avg_nnz / d.n_features AS density,
         CAST(u.max_index AS INTEGER) AS max_index
       FROM datasets d
       LEFT JOIN (SELECT dataset_id, count(*) AS n_rows, count(DISTINCT example_id) AS n_examples FROM examples GROUP BY ALL) r
         USING (dataset_id)
       LEFT JOIN (
         SELECT u.dataset_id, count(*) AS n_usable, count(label) AS n_labelled, count(DISTINCT label) AS n_labels,
           avg(coalesce(k.nnz, 0)) AS avg_nnz, max(k.mx) AS max_index
         FROM usable u LEFT JOIN (SELECT example_id, count(*) AS nnz, max(i) AS mx FROM nz GROUP BY ALL) k USING (example_id)
         GROUP BY ALL
       ) u USING (dataset_id)"""
)

LABEL_DISTRIBUTION = _with(
    """SELECT c.dataset_id, c.label, c.n, c.n / sum(c.n) OVER (PARTITION BY c.dataset_id) AS share,
         ln.label_name, ln.dataset_id IS NOT NULL AS declared
       FROM (SELECT dataset_id, label, count(*) AS n FROM usable GROUP BY ALL) c
       LEFT JOIN (SELECT DISTINCT dataset_id, label + 0.0 AS label, label_name FROM label_names) ln
         ON ln.dataset_id = c.dataset_id AND ln.label = c.label"""
)

FEATURE_STATS = _with(
    """SELECT g.dataset_id, CAST(g.feature_index AS INTEGER) AS feature_index, g.n,
         coalesce(s.nnz, 0) AS n_nonzero,
         coalesce(s.sm, 0) / g.n AS mean,
         CASE WHEN g.n >= 2 THEN sqrt(greatest(0, (coalesce(s.ss, 0) - g.n * pow(coalesce(s.sm, 0) / g.n, 2)) / (g.n - 1))) END AS stddev,
         CASE WHEN s.mn IS NULL THEN 0.0 WHEN coalesce(s.nnz, 0) < g.n THEN least(s.mn, 0.0) ELSE s.mn END AS min,
         CASE WHEN s.mx IS NULL THEN 0.0 WHEN coalesce(s.nnz, 0) < g.n THEN greatest(s.mx, 0.0) ELSE s.mx END AS max
       FROM (
         SELECT c.dataset_id, c.n, unnest(range(d.n_features)) AS feature_index
         FROM (SELECT dataset_id, count(*) AS n FROM usable GROUP BY ALL) c JOIN datasets d USING (dataset_id)
       ) g
       LEFT JOIN (
         SELECT dataset_id, i, count(*) AS nnz, sum(v) AS sm, sum(v * v) AS ss, min(v) AS mn, max(v) AS mx FROM nz GROUP BY ALL
       ) s ON s.dataset_id = g.dataset_id AND s.i = g.feature_index"""
)

TOP_TERMS = _with(
    """SELECT dataset_id, CAST(rank AS INTEGER) AS rank, CAST(i AS INTEGER) AS feature_index, total FROM (
         SELECT dataset_id, i, sum(v) AS total,
           row_number() OVER (PARTITION BY dataset_id ORDER BY sum(v) DESC, i) AS rank
         FROM nz WHERE kind = 'count' GROUP BY dataset_id, i
       ) WHERE rank <= 20"""
)

CONFLICTING_LABELS = _with(
    """SELECT dataset_id, min(example_id) AS first_example_id, count(*) AS n_examples,
         list_sort(list_distinct(list(label))) AS labels
       FROM (
         SELECT u.example_id, u.dataset_id, u.label, coalesce(k.ix, []) AS ix, coalesce(k.vx, []) AS vx
         FROM usable u LEFT JOIN (
           SELECT example_id, list(i ORDER BY i) AS ix, list(v ORDER BY i) AS vx FROM nz GROUP BY example_id
         ) k USING (example_id)
         WHERE u.label IS NOT NULL
       )
       GROUP BY dataset_id, ix, vx
       HAVING count(DISTINCT label) >= 2"""
)

_LINES = r"""
parsed AS (
  SELECT l.file_id, l.line_no, l.line, f.dataset_id, f.file_name, f.num_features,
    regexp_replace(l.line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM svm_lines l JOIN svm_files f USING (file_id)
),
tok AS (
  SELECT *, string_split_regex(t, ' +') AS toks FROM parsed
),
chk2 AS (
  SELECT *,
    toks[2:] AS pairs,
    list_transform(toks[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS ix,
    list_transform(toks[2:], lambda p: TRY_CAST(split_part(p, ':', 2) AS DOUBLE)) AS vx
  FROM tok
),
st AS (
  SELECT *,
    CASE
      WHEN t = '' OR starts_with(t, '#') THEN 'skipped'
      WHEN regexp_full_match(toks[1], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(toks[1] AS DOUBLE))
        AND len(list_filter(pairs, lambda p: NOT regexp_full_match(p, '[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))) = 0
        AND len(list_filter(ix, lambda i: i IS NULL OR i < 1 OR (num_features IS NOT NULL AND i > num_features))) = 0
        AND len(list_filter(vx, lambda v: v IS NULL OR NOT isfinite(v))) = 0
        AND ix = list_sort(list_distinct(ix))
      THEN 'good' ELSE 'bad'
    END AS status
  FROM chk2
)
"""

FILE_RECONCILE = _with(
    """SELECT f.file_id, f.dataset_id, f.file_name,
         coalesce(c.n_good, 0) AS n_good, coalesce(c.n_bad, 0) AS n_bad, coalesce(c.n_skipped, 0) AS n_skipped,
         f.declared_lines,
         coalesce(f.declared_lines = coalesce(c.n_good, 0) + coalesce(c.n_bad, 0), false) AS complete,
         CAST(coalesce(f.num_features, CASE WHEN c.w > 0 THEN c.w END) AS INTEGER) AS width
       FROM svm_files f LEFT JOIN (
         SELECT file_id,
           count(*) FILTER (WHERE status = 'good') AS n_good,
           count(*) FILTER (WHERE status = 'bad') AS n_bad,
           count(*) FILTER (WHERE status = 'skipped') AS n_skipped,
           max(CASE WHEN status = 'good' THEN coalesce(list_max(ix), 0) END) AS w
         FROM st GROUP BY file_id
       ) c USING (file_id)""",
    _LINES,
)

REDELIVERED_FILES = """
WITH per AS (
  SELECT f.file_name, f.file_id, f.dataset_id, f.received_at,
    (SELECT coalesce(list(line_no || chr(1) || line ORDER BY line_no), []) FROM svm_lines l WHERE l.file_id = f.file_id) AS body
  FROM svm_files f
)
SELECT file_name,
  arg_max(dataset_id, (received_at, file_id)) AS dataset_id,
  count(*) AS n_deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  arg_max(file_id, (received_at, file_id)) AS latest_file_id,
  count(DISTINCT body) = 1 AS identical
FROM per GROUP BY file_name HAVING count(*) >= 2
"""
