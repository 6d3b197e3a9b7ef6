import re

from pyspark.sql import functions as F

from vela.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Identifiers made up for the test; none belongs to anyone.
MADE = [
    "mail a@b.c_d@e.f now, x@y.z@q.r, é😀 u.v+w@a-b.example.com. bad@host end@",
    "ip 1.2.3.4 and 1.2.3.4.5.6.7.8 and 256.1.1.1 and 0255.001.2.3 and 1.2.3, 99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 378282246310005 5105105105105100 7, 1  2",
    "call +1 (569) 555-7279 or +44.20.7946.0958.  +1+1 (222) 333-4444 +12 +1234567890123456",
]


def luhn(digits):
    parts = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(parts) % 10 == 0


def expected_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), order, kind, m.end()))
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_patterns_against_plain_matching(spark, docs, texts, no_docs):
    more = dict(enumerate([*MADE, "9" * 30_000, "a." * 20_000 + "@", "1.1" * 20_000, "q" * 50_000 + "@a.b", "a@" + "b." * 20_000 + "c"], 500))
    df = docs.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    slow = {500 + len(MADE) + k for k in range(5)}
    for r in df.select("doc_id", "text", pii.spans(F.col("text")).alias("s"), pii.redact(F.col("text"), pii.spans(F.col("text"))).alias("clean")).collect():
        got = [(s.kind, s.start, s.end) for s in r.s or []]
        if r.doc_id not in slow:
            assert got == expected_spans(r.text or ""), r.text
        if not got:
            assert r.clean == r.text
    last = df.where("doc_id = 508").select(pii.spans(F.col("text")).alias("s")).first().s
    assert [(s.start, s.end) for s in last] == [(0, 40_003)]
    assert no_docs.select(pii.spans(F.col("text"))).collect() == []


def test_redaction_keeps_everything_else(spark):
    df = spark.createDataFrame([("é😀 a@b.co, +1 (569) 555-7279!",)], "text string")
    assert df.select(pii.redact(F.col("text"), pii.spans(F.col("text")))).first()[0] == "é😀 [email], [phone]!"


def test_contexts_discover_codes_without_a_pattern(spark, no_docs):
    rows = [(f"filler text account {4000000000000000 + 10 * i} more" if i % 2 else f"account u{i}@mail.example.com seen",) for i in range(400)]
    rows += [(f"order 77-{i}-abc was shipped",) for i in range(300)] + [("their account AB-99-1234 closed",), (None,), ("",)]
    df = spark.createDataFrame(rows, "text string")
    contexts = pii.learn_contexts(df, least_score=0.5)
    assert contexts == {"account": "email"}
    found = df.where("text like 'their%' or text like 'order 77-1-%'").select("text", pii.spans(F.col("text"), contexts).alias("s")).collect()
    assert {r.text[:5]: [(s.start, s.end, s.learned) for s in r.s] for r in found} == {"their": [(14, 24, True)], "order": []}
    assert pii.learn_contexts(no_docs) == {}


def test_contexts_count_by_their_own_evidence_and_lead_to_others(spark):
    # Addresses and codes made up for the test.
    many = spark.range(30_000).selectExpr("concat('write u', id, '@mail.example.com') AS text")
    few = [(f"badge b{i}@mail.example.com",) for i in range(400)] + [(f"{word} QX-{i}-77",) for i in range(25) for word in ("badge", "pass")]
    few += [(f"rare r{i}@mail.example.com",) for i in range(25)] + [(f"order ZZ-{i}-55",) for i in range(50)]
    contexts = pii.learn_contexts(many.union(spark.createDataFrame(few, "text string")))
    assert contexts == dict.fromkeys(["write", "badge", "rare", "pass"], "email")


def test_many_contexts(spark):
    contexts = {f"w{chr(97 + i % 26)}{chr(97 + i // 26)}": pii.KINDS[i % 4] for i in range(300)}
    df = spark.createDataFrame([(f"{word} QX-1-77", kind) for word, kind in [*contexts.items(), ("none", None)]], "text string, kind string")
    found = df.select("kind", pii.spans(F.col("text"), contexts)["kind"].alias("kinds")).collect()
    assert all(r.kinds == ([r.kind] if r.kind else []) for r in found)
