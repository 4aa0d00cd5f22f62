"""Benchmark items in made-up documents, against exact containment of every item in every document."""

import random

from pricelab.llm.decontaminate import find_contamination


def _runs(words, size):
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_hits_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {i: words(rng.choice([2, 3, 4, 5, 6, 12, 40, 90])) for i in range(120)}
    docs = {}
    for i in range(300):
        text = words(rng.choice([0, 3, 30, 400, 3000]))
        for item in rng.sample(sorted(items), rng.choice([0, 1, 2])):
            copy = list(items[item])
            if rng.random() < 0.5:
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = copy
        docs[i] = text
    want = {}
    for d, text in docs.items():
        for i, item in items.items():
            size = min(5, len(item))
            parts = _runs(item, size)
            share = len(parts & _runs(text, size)) / len(parts)
            if share >= 0.8:
                want[d, i] = round(share, 9)
    rows = spark.createDataFrame([(d, " ".join(t).upper(), 0.5) for d, t in docs.items()] * 2 + [(None, "w1", 0.1), (999, None, 0.1)],
                                 "doc_id long, text string, containment double")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.containment, 9) for r in find_contamination(rows, benchmark).collect()}
    assert got == want and len(want) > 100
