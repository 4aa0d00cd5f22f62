"""Periodic runs on made-up word sequences, against a comparison of every word at every lag."""

import random

from pricelab.llm.periodic import find_periodic_runs, report_runs, runs_of


def _every_lag(words):
    found = []
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            length = end - at + lag
            if end > at and length >= max(6, 4 * lag) and not any(s <= at and at + length <= s + n for s, n, _ in found):
                found.append((at, length, lag))
            at = max(end, at + 1)
    return sorted(found)


def test_runs_equal_a_scan_of_every_lag():
    rng = random.Random(3)
    for _ in range(1500):
        words = []
        while len(words) < 60:
            block = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 6))]
            words += (block * rng.randint(1, 7))[:rng.randint(1, 40)]
        assert runs_of(words) == _every_lag(words)


def test_odd_texts(spark):
    long = "a b c " * 100_000
    texts = [None, "", " \n", "x " * 5, "x " * 6, "x " * 6, "one go go go go go go two", long]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "y", 1)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    assert len(got) == 9 and [len(got[i].runs) for i in range(8)] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert got[6].collapsed == "one go two" and tuple(got[6].runs[0]) == (1, 6, 1) and got[7].collapsed == "a b c"
    best = {r.doc_id: r for r in report_runs(docs).collect()}
    assert best[7].exponent_milli == 100_000_000 and best[0].start is None and best[0].n_runs == 0
    assert report_runs(docs.limit(0)).count() == 0
