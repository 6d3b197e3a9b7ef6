"""The operators applied to the tables ``documents``, ``pages`` and ``embeddings``, one function each.

Every function takes the session and the folder with the tables and reads whole tables
and whole texts. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vela.llm import byte_bpe, exact_dedup, language, licenses, packing, pii, sampling, simhash, toxicity, url_filter, warc, whitening
from vela.llm.ordering import followers
from vela.session import fresh_dir, read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = docs.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared work folder and read back from them."""
    path = fresh_dir(spark, "page-archives")
    warc.write_archives(warc.page_records(read_table(spark, sf_dir, "pages")), path)

    def number(record: str) -> Column:
        return F.regexp_extract(record, r"(-?\d+)$", 1).try_cast("long")

    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "target_uri"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and wording in every document; the score is the share of its words inside them."""
    templates, labels = zip(*licenses.PHRASES.items(), *licenses.TEMPLATES.items())
    found = read_table(spark, sf_dir, "documents").select("doc_id", licenses.scan(F.col("text"), list(templates)).alias("f")).select("doc_id", "f.*")
    names = F.array(*[F.lit(x) for x in labels])
    base = F.filter("hits", lambda h: h["template"] < len(licenses.PHRASES))

    def labels_of(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: F.get(names, h["template"])))), ",")

    starts = F.transform(base, lambda h: h["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels_of(base).alias("base_labels"),
        labels_of(F.col("hits")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"),
        "hits",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text but for white space."""
    return exact_dedup.copies(read_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, with a checksum of each piece's ids."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = packing.pack(read_table(spark, sf_dir, "documents"), f.read(), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all places with those that contexts add."""
    docs = read_table(spark, sf_dir, "documents")
    contexts = pii.learn_contexts(docs)
    found = docs.select("doc_id", pii.spans(F.coalesce("text", F.lit("")), contexts).alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: ~s["learned"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))


def weighted_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are.

    The edited copy has the last third of its characters replaced by as many from the
    beginning of the next document, in descending order of ids; the first one follows the last.
    Each row is a document of its own: those with equal ids follow one another, and those
    without an id come last.
    """
    row = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    docs = read_table(spark, sf_dir, "documents").select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    order = followers(docs.select("row", F.char_length("text").cast("long").alias("n_chars")), "row")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    heads = docs.join(order.select(F.col("row").alias("owner"), "n_chars", F.col("next_id").alias("row")), "row")
    heads = heads.select(F.col("owner").alias("row"), "n_chars", F.substring("text", F.lit(1), third).alias("head"))
    both = docs.join(heads, "row")
    # The texts share all words before the cut; the word that it goes through belongs to what follows.
    size = F.col("n_chars").cast("int") - third
    shared, tail = F.substring("text", F.lit(1), size), F.substring("text", size + 1, third)
    whole = F.regexp_extract(shared, r"^(?s:.*)[\x00-\x20]", 0)
    torn = F.substring(shared, F.char_length(whole) + 1, F.char_length(shared))
    cuts = F.array(
        F.struct(whole.alias("part"), F.lit(True).alias("own"), F.lit(True).alias("edited")),
        F.struct(F.concat(torn, tail).alias("part"), F.lit(True).alias("own"), F.lit(False).alias("edited")),
        F.struct(F.concat(torn, "head").alias("part"), F.lit(False).alias("own"), F.lit(True).alias("edited")),
    )
    parts = both.select("row", F.explode(cuts).alias("c")).select("row", "c.*")
    prints = sampling.fingerprints(parts, ["row"], "part", ["own", "edited"])
    digests = both.select("row", "n_chars", F.sha2(F.concat(shared, "head"), 256).alias("edited_sha256"))
    found = prints.join(digests, "row").checkpoint()
    following = order.select("row", "next_id").join(found.select(F.col("row").alias("next_id"), F.col("own").alias("following")), "next_id")
    return found.join(following.select("row", "following"), "row").select(
        "row.doc_id",
        "n_chars",
        "edited_sha256",
        sampling.as_text(F.col("own")).alias("fingerprint"),
        sampling.as_text(F.col("edited")).alias("edited_fingerprint"),
        sampling.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        sampling.likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that aren't held out; rows without an id are learned from."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    network = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), network).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), F.col("f.score").alias("score"))


def toxic_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labelled documents that aren't held out.

    Documents without an id have no label and are scored like others.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").hint("merge")  # the same plan at every size
    model = toxicity.fit(docs.where(~held_out).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every complete embedding along the 32 main directions of all, each scaled to unit variance."""
    vectors = read_table(spark, sf_dir, "embeddings").where(whitening.complete(F.col("embedding")))
    vectors = vectors.select("vec_id", whitening.quantised(F.col("embedding"), scale=64, offset=1_000_000).alias("x"))
    model = whitening.fit(vectors, "x", components=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = vectors.select("vec_id", whitening.whiten(F.col("x"), model).alias("w"))
    found = found.select("vec_id", F.col("w.deviation").alias("deviation"), F.posexplode("w.whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


# Which sites to take pages from: host, path and verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge(read_table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")
