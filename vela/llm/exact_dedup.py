"""Exact duplicates: grouped by a 128-bit content hash, told apart by their bytes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = without_white_space,
    content_hash: Callable[[Column], Column] = F.md5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """For every document the copy that stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are copies when their normalised texts have the same bytes. The one with the
    most characters before normalising stays, then the one with the smallest id. Null texts
    count as empty. A null id comes last and is only kept where no copy has an id. Rows
    that repeat the id and length of the kept one are kept alike; columns named in ``carry``
    are added to the result, to tell them apart.

    Grouping on the hash and the text compares the bytes of all texts with equal hashes, and
    tasks reduce their own copies before anything is shuffled. The second pass over the
    documents joins hashes only, so a text that a third of all rows share is no burden.
    """
    original = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), normalise(original).alias("content"), F.char_length(original).alias("chars"), *carry)
    rows = rows.withColumn("hash", content_hash(F.col("content")))
    # Length and id in one number, which an aggregate can hold in place: longest first, then smallest id.
    per_char = F.lit(str(2**65)).cast("decimal(38,0)")
    last = F.lit(str(2**64)).cast("decimal(38,0)")
    rank = (F.col("chars") * per_char - F.coalesce(F.col("id").cast("decimal(38,0)"), last)).cast("decimal(38,0)")
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.count("*").alias("group_size"), F.max("chars").alias("longest"), F.max(rank).alias("best"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size", "longest", (F.col("longest") * per_char - F.col("best")).alias("keep"))
        .withColumn("keep_id", F.when(F.col("keep") < last, F.col("keep").cast("long")))
        .drop("keep")
    )
    return (
        rows.select("id", "chars", "hash", F.sha2("content", 256).alias("text_sha256"), *carry)
        .join(groups, ["hash", "text_sha256"])
        .select(
            F.col("id").alias("doc_id"),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("longest"))).alias("kept"),
            "text_sha256",
            *carry,
        )
    )
