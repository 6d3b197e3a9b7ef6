"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before kept and the
folder with the tables. Its result is written as Parquet and read again for the next one.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.llm import exact_dedup, language, packing, pii, simhash
from vela.llm.queries import tokenizer_file
from vela.session import fresh_dir, read_table


def _with_row(docs: DataFrame) -> DataFrame:
    """Documents with their place in the stored table, which tells apart rows that repeat an id or have none."""
    return docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_row"))


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents at these places."""
    return docs.join(rows.select("_row"), "_row", "left_semi").drop("_row")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is found; texts without letters go. Missing languages are filled in.

    Where no text has a language to learn from, missing ones stay missing.
    """
    network = language.fit(docs)
    if network is None:
        return docs.where(language.has_letters(F.col("text")))
    found = docs.withColumn("_found", language.identify(F.col("text"), network)["lang"]).where(F.col("_found") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_found")).drop("_found")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    docs = _with_row(docs)
    kept = exact_dedup.copies(docs, carry=["_row"]).where("kept")
    return _keep(docs, kept.groupBy("text_sha256").agg(F.min("_row").alias("_row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    docs = _with_row(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    found = simhash.near_duplicates(docs.select(rank.alias("rank"), "text"), "rank", shingle=3, distance=3)
    return _keep(docs, found.where("doc_id = component_id").select("doc_id._row"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    contexts = pii.learn_contexts(docs)
    clean = docs.withColumn("_spans", pii.spans(F.col("text"), contexts))
    return clean.withColumn("text", pii.redact(F.col("text"), F.col("_spans"))).drop("_spans").withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents with their ids."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.pack(docs, f.read(), length=2048)


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; stages are written to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
