import random
import re

import xxhash
from pyspark.sql import functions as F

from vela.llm import exact_dedup, simhash
from vela.llm.components import components


def check_copies(rows, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    for r in rows:
        group = [i for i in texts if plain[i] == plain[r.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), keep == r.doc_id)


def test_exact_copies(docs, texts, no_docs):
    rows = exact_dedup.copies(docs).collect()
    assert len(rows) == len(texts)
    check_copies(rows, texts)
    assert exact_dedup.copies(no_docs).collect() == []


def test_texts_with_equal_hashes_are_told_apart_by_their_bytes(docs, texts):
    check_copies(exact_dedup.copies(docs, content_hash=lambda c: F.length(c).cast("string")).collect(), texts)


def test_copies_without_ids_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (3, "ab"), (3, "ab"), (None, "x"), (-5, "y"), (-7, "y")], "doc_id long, text string")
    rows = sorted((exact_dedup.copies(df).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert sum(r.kept for r in rows) == 3
    assert [(r.keep_id, r.kept) for r in rows if r.doc_id == 3] == [(None, False)] * 2  # the longer original stays
    assert {(r.doc_id, r.keep_id) for r in rows if r.doc_id in (-5, -7)} == {(-5, -7), (-7, -7)}


def brute_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(nodes, links):
    """Smallest member of each node's group, by following links one at a time."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicates(docs, texts, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fp & (1 << 64) - 1 for i, r in rows.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in rows.items()} == groups_of(prints, links)
    assert simhash.near_duplicates(no_docs).collect() == []


def test_links_lose_no_pair(spark):
    rng = random.Random(3)
    prints = {0, 1, -1, 1 << 62, -(1 << 63)}
    for _ in range(60):
        seed = rng.getrandbits(64)
        for k in (0, 1, 2, 3, 3, 4, 5):
            x = seed
            for b in rng.sample(range(64), k):
                x ^= 1 << b
            prints.add(x - (1 << 64) if x >> 63 else x)
    found = [(r.a, r.b) for r in simhash.links(spark.createDataFrame([(p,) for p in prints] * 2, "fp long")).collect()]
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert set(found) == expected and len(found) == len(expected)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 200), (300, 301), (301, 300)]
    rows = components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert {r.node: r.component for r in rows} == groups_of(nodes, [x for x in links if x[0] != x[1]])
    assert len(rows) == len(nodes)
