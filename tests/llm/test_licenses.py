import re

import pytest
from pyspark.sql import functions as F

from vela.llm import licenses


def matched(template, text):
    return [(a, b) for _, a, b in licenses.find(licenses.words_of(text), (template,))]


def test_optional_and_replaceable_regions():
    t = "granted to <<var;words=1-3>> free<<beginOptional>> of any <<beginOptional>>kind of <<endOptional>>charge<<endOptional>> here"
    assert matched(t, "Granted to You, free here") == [(0, 5)]
    assert matched(t, "granted to a b c free of any charge here") == [(0, 10)]
    assert matched(t, "granted to a free of any kind of charge here") == [(0, 10)]
    assert matched(t, "granted to free here") == []
    assert matched(t, "granted to a b c d free here") == []
    assert matched(t, "granted to a free of charge here") == []
    with pytest.raises(ValueError):
        licenses.compile_template("a <<beginOptional>>b")
    with pytest.raises(ValueError):
        matched("<<beginOptional>>a <<endOptional>><<var;words=0-2>> b", "a b")


def test_phrases_against_a_plain_search(spark, docs, texts, no_docs):
    extra = ["MIT License, mit-license; Apache LICENSE cc.by", "gnu gnu general public license general", "This work is licensed under the GNU General Public License, version 3."]
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    phrases = list(licenses.PHRASES)
    everything = phrases + list(licenses.TEMPLATES)
    for r in df.select("doc_id", "text", licenses.scan(F.col("text"), everything).alias("f")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        expected = sorted((i, k) for k, p in enumerate(phrases) for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert r.f.n_words == len(words)
        assert sorted((h.start, h.template) for h in r.f.hits if h.template < len(phrases)) == expected
        if r.doc_id == 1002:
            assert {everything[h.template][:9] for h in r.f.hits} == {"gnu gener", "this work"}
            assert r.f.covered == 12
    assert no_docs.select(licenses.scan(F.col("text"), phrases)).collect() == []
