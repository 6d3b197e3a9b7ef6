import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vela.llm import language

SYLLABLES = {"aa": ["ba", "ko", "ti", "ru"], "bb": ["sch", "ein", "ung", "ä"], "cc": ["ción", "que", "ñ", "ar"]}


def made_texts(n, seed):
    """Texts of invented syllables, one set for each invented language."""
    rng = random.Random(seed)
    return [(" ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))), lang) for lang in SYLLABLES for _ in range(n)]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = language.new_network(["a", "b", "c"], 4, rng)
    network.units = [tuple(w.astype(np.float64) for w in u) for u in network.units]
    data, target = rng.integers(60, 64, (7, 5)).astype(np.uint8), rng.integers(0, 3, 5)
    _, found = language.gradients(network, data, target)
    for w, g in zip(network.parameters(), found):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, losses = w[at], []
        for d in (0.01, -0.01):
            w[at] = old + d
            losses.append(language.gradients(network, data, target)[0])
        w[at] = old
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(g[at], rel=0.05, abs=1e-4)


def test_held_out_accuracy_and_odd_texts(spark, docs, texts, no_docs):
    network = language.fit(spark.createDataFrame([*made_texts(60, 1), (None, "aa"), ("ba", None), ("12", "zz")], "text string, lang string"))
    assert network.languages == ["aa", "bb", "cc"]
    test = spark.createDataFrame(made_texts(40, 2), "text string, lang string")
    right = test.select((language.identify(F.col("text"), network)["lang"] == F.col("lang")).cast("double").alias("r")).agg(F.avg("r")).first()[0]
    assert right >= 0.97
    rows = {r.doc_id: r.f for r in docs.select("doc_id", language.identify(F.col("text"), network).alias("f")).collect()}
    assert rows.keys() == texts.keys()
    for i, f in rows.items():
        letters = any(c.isalpha() for c in texts[i] or "")
        assert (f.lang == "und", f.score == 0) == (not letters, not letters) and 0 <= f.score <= 1
    assert language.fit(no_docs.withColumn("lang", F.lit("aa"))) is None
    assert docs.select(language.identify(F.col("text"), None)["lang"]).distinct().first()[0] == "und"


def test_every_byte_counts_once():
    texts = [b"x" * n for n in (0, 1, 127, 128, 129, 1000)]
    windows, text, first = language.cut(texts, 128)
    assert windows.shape[1] == 128
    assert np.bincount(text, weights=128 - first).tolist() == [128, 128, 128, 128, 129, 1000]
