"""LIBSVM line parsing as SQL expressions.

A line is trimmed of leading and trailing characters at or below U+0020. Empty lines
and lines starting with ``#`` are skipped. A good line is tokens separated by one or
more plain spaces: a decimal label (sign and exponent allowed), then ``i:v`` tokens
with ``i`` an integer >= 1, strictly ascending, at most the declared width when there
is one, and ``v`` a finite decimal. Anything else (tabs, no-break spaces, inline
comments, ``NA``, ``x``, index 0, repeats) makes the line bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse(lines: DataFrame, line: str = "line", width: str = "num_features") -> DataFrame:
    """Add status ('good', 'bad', 'skipped'), label, max_index, indices (0-based) and vals.

    indices/vals keep only non-zero values; max_index is the largest 1-based index
    written on the line (0 for a bare label). The line's shape is checked by two
    regular expressions; numbers are then pulled out with ``regexp_extract_all`` and
    array casts, so only lines with explicit zeros touch a per-element lambda.
    """
    # The label token, anchored at the start; then any token after a space that is not
    # an i:v pair marks the line bad. Neither pattern repeats a group, so very long
    # lines do not make the regex engine recurse per entry.
    label_ok = rf"^{DECIMAL}(?: |\z)"
    bad_token = rf" (?=[^ ])(?![0-9]+:{DECIMAL}(?: |\z))"
    t = F.regexp_replace(F.col(line), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    df = lines.withColumn("__t", t)
    df = df.withColumn("__ok", F.col("__t").rlike(label_ok) & ~F.col("__t").rlike(bad_token))
    # Patterns go through the Python API so that no SQL string escaping touches them.
    df = df.withColumn("__i", F.regexp_extract_all(F.col("__t"), F.lit(" ([0-9]+):"), 1).try_cast("array<bigint>"))
    df = df.withColumn("__v", F.regexp_extract_all(F.col("__t"), F.lit(f":({DECIMAL})"), 1).try_cast("array<double>"))
    df = df.withColumn("__l", F.expr("try_cast(split(__t, ' ', 2)[0] AS DOUBLE)"))
    skipped = F.expr("__t = '' OR startswith(__t, '#')")
    good = F.expr(
        f"""__ok AND __l IS NOT NULL AND NOT isnan(__l) AND abs(__l) != double('infinity')
            AND size(array_compact(__i)) = size(__i) AND size(array_compact(__v)) = size(__v)
            AND coalesce(array_min(__i) >= 1, true)
            AND coalesce(array_max(__i) <= coalesce({width}, 2147483647), true)
            AND NOT coalesce(isnan(array_max(__v)) OR array_max(__v) = double('infinity')
                             OR array_min(__v) = double('-infinity'), false)
            AND __i = array_sort(array_distinct(__i))"""
    )
    status = F.when(skipped, F.lit("skipped")).when(good, F.lit("good")).otherwise(F.lit("bad"))
    df = df.withColumn("status", status)
    is_good = F.col("status") == "good"
    has_zero = F.expr("array_contains(__v, 0D)")
    idx0 = F.expr("transform(__i, i -> CAST(i - 1 AS INT))")
    return df.select(
        *[c for c in lines.columns],
        "status",
        F.when(is_good, F.col("__l") + F.lit(0.0)).alias("label"),
        F.when(is_good, F.coalesce(F.array_max("__i"), F.lit(0)).cast("int")).alias("max_index"),
        F.when(is_good & has_zero, F.expr("transform(filter(arrays_zip(__i, __v), e -> e.__v != 0D), e -> CAST(e.__i - 1 AS INT))"))
        .when(is_good, idx0)
        .alias("indices"),
        F.when(is_good & has_zero, F.expr("transform(filter(arrays_zip(__i, __v), e -> e.__v != 0D), e -> e.__v)"))
        .when(is_good, F.col("__v"))
        .alias("vals"),
    )


def format_line(label: str = "label", indices: str = "indices", vals: str = "vals") -> Column:
    """LIBSVM text for a row: label, then ``i:v`` with 1-based ascending indices.

    Doubles are written in their shortest round-trip form, so reading back gives the
    same values.
    """
    return F.expr(
        f"concat_ws(' ', cast({label} AS STRING), "
        f"concat_ws(' ', transform(arrays_zip({indices}, {vals}), e -> concat(cast(e.{indices} + 1 AS STRING), ':', cast(e.{vals} AS STRING)))))"
    )
