"""Running totals against a plain loop."""

import random

from vela.operators.running import running_totals


def test_totals_match_a_loop(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), None if i == 7 else i, rng.randint(0, 5)) for i in range(500)]
    found = running_totals(spark.createDataFrame(rows, "g string, k int, v int").repartition(5), ["g"], ["k"], {"n": "1", "v": "v"})
    assert found.columns == ["g", "k", "v", "n_before", "v_before", "n_total", "v_total"]
    expected, seen = [], {}
    for g, k, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        n, total = seen.get(g, (0, 0))
        expected.append((g, k, v, n, total))
        seen[g] = (n + 1, total + v)
    expected = [(*r, *seen[r[0]]) for r in expected]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_without_groups_or_rows(spark):
    rows = spark.createDataFrame([(k,) for k in range(100)], "k int").repartition(4)
    assert sorted(map(tuple, running_totals(rows, [], ["k"], {"n": "1"}).collect())) == [(k, k, 100) for k in range(100)]
    assert running_totals(rows.where("false"), [], ["k"], {"n": "1"}).collect() == []
