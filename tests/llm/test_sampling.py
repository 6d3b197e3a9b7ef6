import random
from collections import Counter

from pyspark.sql import functions as F

from vela.llm import sampling
from vela.llm.ordering import followers


def jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_collisions_follow_the_generalised_jaccard_similarity(spark):
    rng = random.Random(2)
    pairs = []
    for k in range(60):
        vocabulary = [f"{k}w{i}" for i in range(60)]  # else all pairs would share the same luck
        a = rng.choices(vocabulary, weights=range(1, 61), k=120)
        b = a[: 2 * k] + rng.choices(vocabulary, weights=range(60, 0, -1), k=120 - 2 * k)
        pairs.append((k, " ".join(a), " ".join(b)))
    df = spark.createDataFrame([(2 * k + j, t) for k, *ts in pairs for j, t in enumerate(ts)], "id long, text string")
    prints = {r.id: r.samples for r in sampling.fingerprints(df, ["id"]).collect()}
    errors = []
    for k, a, b in pairs:
        same = sum(x == y for x, y in zip(prints[2 * k], prints[2 * k + 1])) / sampling.SAMPLES
        errors.append(same - jaccard(a, b))
    assert abs(sum(errors)) / len(errors) < 0.02
    assert max(map(abs, errors)) < 0.25
    # Each of n independent samples agrees with probability j, so the variance is j (1 - j) / n.
    spread = sum(j * (1 - j) for j in (jaccard(a, b) for _, a, b in pairs))
    assert sum(e * e for e in errors) < spread / 48


def test_odd_texts(docs, texts, no_docs):
    prints = {r.doc_id: r.samples for r in sampling.fingerprints(docs.repartition(2, "doc_id"), ["doc_id"]).collect()}
    assert prints.keys() == texts.keys()
    assert prints[0] == prints[1] == prints[2] == prints[3] != prints[4]
    last = max(texts)
    assert prints[last - 2] == prints[last - 1] == prints[11]  # repeated, and with a blank after it
    assert sampling.fingerprints(no_docs, ["doc_id"]).collect() == []


def test_versions_that_share_parts_have_the_fingerprints_of_their_whole_texts(spark):
    parts = [(1, "a b a ", True, True), (1, "c a", True, False), (1, "d", False, True), (2, "", True, True), (2, "x", False, True)]
    both = sampling.fingerprints(spark.createDataFrame(parts, "id int, text string, old boolean, new boolean"), ["id"], versions=["old", "new"])
    whole = [(1, 0, "a b a c a"), (1, 1, "a b a d"), (2, 0, None), (2, 1, "x")]
    alone = sampling.fingerprints(spark.createDataFrame(whole, "id int, version int, text string"), ["id", "version"]).collect()
    assert {(r.id, v): r[n] for r in both.collect() for v, n in enumerate(("old", "new"))} == {(r.id, r.version): r.samples for r in alone}


def test_likeness_and_text(spark):
    df = spark.createDataFrame([([1, 2, 3, 255], [1, 9, 3, 255])], "a array<int>, b array<int>")
    assert df.select(sampling.likeness(F.col("a"), F.col("b")), sampling.as_text(F.col("a"))).first()[:] == (0.75, "0000001000000200000030000" + "0ff")


def test_followers_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr("vela.llm.ordering.ROWS_PER_RANGE", 7)
    ids = random.Random(4).sample(range(-500, 500), 60)
    rows = followers(spark.createDataFrame([(i,) for i in [*ids, None]], "id long"), "id").collect()
    order = sorted(ids)
    assert {r.id: r.next_id for r in rows} == dict(zip(order, [order[-1], *order[:-1]]))
    assert [r.next_id for r in followers(spark.createDataFrame([(5,)], "id long"), "id").collect()] == [5]
    assert followers(spark.createDataFrame([], "id long"), "id").collect() == []
