import random
import re

import pytest

from vela.llm import url_filter


def plain(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, v == "block") for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, blocks = max(fitting, default=(0, None, False))
    return host, path, rule, "block" if blocks else "allow"


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "id int, url string, address string, rule string").repartition(3)
    found = url_filter.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert found.columns == ["id", "url", "address", "host", "path", "rule", "verdict"]
    rows = found.orderBy("id").collect()
    assert [(r.id, *r[3:]) for r in rows] == [(i, *plain(u, rules)) for i, u in enumerate(urls)]


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "/", "block")]
RULES += [("b.org", "/", "allow"), ("b.org", "/", "block"), ("org", "/x/y/z/", "block")]


def test_odd_addresses(spark):
    urls = [None, "", "example.com/en/", "://", "http://", "http:///en/", "http://example.com", "http://example.com?/en/", "http://example.com/en"]
    urls += ["http://EXAMPLE.com/en/", "http://example.com/EN/", "http://www.example.com/en/a#b", "x://badexample.com/en/", "ftp://a.net/es/?q", "http://a.b.org//"]
    urls += ["http://İ.com/", "http://.com/", "http://a..com/", "http://com./", "r?u=http://b.org/://x.com/", "http://u:p@a.net:80/", "http://x.org/x/y/z/w", "http://x.org/x/y/z"]
    urls += ["http://" + "a." * 3000 + "com/" + "b/" * 3000, "http://a.net/es/\n/c", *["http://b.org/"] * 50, *[None] * 50]
    check(spark, urls, RULES)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_lists(spark, seed):
    rng = random.Random(seed)
    host = lambda: ".".join(rng.choices("abc", k=rng.randint(1, 4)))
    path = lambda: "/" + "".join(x + "/" for x in rng.choices(["x", "yy"], k=rng.randint(0, 3)))
    # One rule a text, as equal texts of host and path can't disagree.
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in {(host(), path()) for _ in range(60)}]
    check(spark, [f"http://{host()}{path()}{rng.choice(['', 'z', 'x'])}" for _ in range(400)], rules)


def test_empty_tables_and_rules_of_another_form(spark):
    rules = spark.createDataFrame([("a.com", "/x", "block"), ("", "/", "block"), (None, "/", "block"), ("a.com", "", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.com/x/",)], "url string")
    for some in (rules, rules.where("false")):
        assert url_filter.judge(pages, some).first()[1:] == ("a.com", "/x/", None, "allow")
    assert url_filter.judge(pages.where("false"), rules).collect() == []
