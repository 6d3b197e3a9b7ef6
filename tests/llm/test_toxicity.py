import math
import random

import pytest
from pyspark.sql import functions as F

from vela.llm import toxicity


def made_texts(n, seed):
    """Texts of invented words; some forms of two invented stems stand for abuse."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(["lo", "mi", "na", "re", "tu", "sa"], k=rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(20, 200))
        if i % 5 == 0:
            text += [rng.choice(["Zork", "vexil"]) + "".join(rng.choices(["lo", "mi", "na"], k=rng.randint(0, 3))) for _ in range(len(text) // 15 + 1)]
            rng.shuffle(text)
        rows.append((" ".join(text), int(i % 5 == 0)))
    return rows


def test_held_out_texts(spark, docs, texts, no_docs):
    model = toxicity.fit(spark.createDataFrame([*made_texts(600, 1), (None, 1), ("", 0), ("lo", None)], "text string, toxic int"))
    rows = spark.createDataFrame(made_texts(200, 2), "text string, toxic int").select("toxic", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.3) == (r.toxic == 1) for r in rows) >= 0.97 * len(rows)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    assert scores.keys() == texts.keys() and all(0 <= s < 0.3 for s in scores.values())
    empty = toxicity.fit(no_docs.withColumn("toxic", F.lit(1)))
    assert docs.select(toxicity.score(F.col("text"), empty).alias("s")).distinct().first().s == 0.5


def test_every_labelled_text_counts(spark):
    # Each invented word stands in the copies of one text only.
    copied = [(f"{word} {word} {word}", 1) for word in ("grutz", "blemp", "quodd", "fiskk", "wubba", "hjorn", "ympel", "cadge") for _ in range(50)]
    model = toxicity.fit(spark.createDataFrame([*made_texts(200, 1), *copied], "text string, toxic int"))
    assert all(model.text(text) > 0 for text, _ in copied)


def spelling(texts, discount=0.75, context=3):
    """A plain Kneser-Ney model: the log-likelihood difference of a word, from the definition."""
    counts = [[w + "\n" for t, y in texts for w in toxicity.words_of(t) if y == side] for side in (1, 0)]
    beginnings = {w[:i] for words in counts for w in words for i in range(1, len(w) + 1)}

    def longer(string):
        """Different strings one character longer that end in this one; for the longest, different beginnings."""
        if len(string) == context + 1 or string[0] == "\t":
            return {b for b in beginnings if ("\t" + b)[-len(string) :] == string and (len(string) == context + 1 or len(b) + 1 == len(string))}
        return {("\t" + b)[-len(string) - 1 :] for b in beginnings if ("\t" + b).endswith(string)}

    letters = {b[-1] for b in beginnings}

    def shared(before, x):
        p = 1 / (len(letters) + 1)
        for k in range(min(len(before), context) + 1):
            c = before[len(before) - k :]
            n = {y: len(longer(c + y)) for y in letters}
            if total := sum(n.values()):
                p = (max(n.get(x, 0) - discount, 0) + discount * sum(v > 0 for v in n.values()) * p) / total
        return p

    def likelihood(words, start):
        before = [w for w in words if w.startswith(start[:-1])]
        if not before:
            return shared("\t" + start[:-1], start[-1])
        kinds = {w[: len(start)] for w in before if len(w) >= len(start)}
        n = sum(w.startswith(start) for w in before)
        return (max(n - discount, 0) + discount * len(kinds) * shared("\t" + start[:-1], start[-1])) / len(before)

    def difference(word):
        word, total = word + "\n", 0.0
        for i in range(1, len(word) + 1):
            if word[:i] not in beginnings:
                break
            total += math.log(likelihood(counts[0], word[:i]) / likelihood(counts[1], word[:i]))
        return total

    return difference


def test_likelihoods_match_the_definition(spark):
    texts = [("zork zorkan lomi lo", 1), ("lomi lo mila mi la zo", 0), ("lo lo lomina", 0), ("zorkan mi", 1), (None, 0)]
    docs = spark.createDataFrame(texts, "text string, label int").selectExpr("*", "label = 0 AS held")
    model = toxicity.learn(toxicity.count_beginnings(docs).checkpoint(), least=1, discount=0.75)
    difference = spelling(texts)
    for word in ["zork", "zorkan", "lo", "lomi", "mila", "zo", "zorkmi", "xy", "l", "lominax"]:
        assert model.word(word) == pytest.approx(difference(word)), word
    assert model.word("zork") > 0 > model.word("mila")


def test_endless_words_and_copies(spark):
    rows = [("x" * 100_000, i % 2) for i in range(60)] + [("y" * 39 + "z", 1)] * 60
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert max(map(len, model.evidence)) <= toxicity.LONGEST + 1 and model.text("y" * 40) > 0
