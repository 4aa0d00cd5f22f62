"""The filter audit on made-up texts, against applying the filters in every order."""

import itertools
import random
import re

from pricelab.llm.filter_audit import FILTERS, audit_filters


def _fails(name, doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id > first[text]}[name]


def test_every_order_equals_filtering_in_that_order(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "B", "#", f"w{rng.random()}", f"v{rng.random()}", f"u{rng.random()}"]) for _ in range(rng.choice([20, 60, 90])))
             for _ in range(40)]
    docs = [(i, rng.choice(texts + [None, ""]), rng.choice(["s", "t", None]), "x") for i in range(150)]
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 150, 2)] + [(None, 1, 1)]
    got = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, source string, failed string"),
                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    first = {}
    for i, text, *_ in docs:
        first.setdefault(text or "", i)
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    want, share = {}, {}
    for part in ("s", "t", ""):
        rows = [(i, {f for f in FILTERS if _fails(f, i, text or "", first)}) for i, text, source, _ in docs if (source or "") == part]
        for order in itertools.permutations(FILTERS):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                share[part, name] = share.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), sum(name in f for _, f in rows) - len(gone), sum(f == {name} for _, f in rows),
                                                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    assert len(got) == len(want) == 3 * 120 * 5
    for r in got:
        assert want[r.part, r.filter_order, r.step] == (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert share[r.part, r.filter_order[r.step - 1]] == r.shapley


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
    one = audit_filters(spark.createDataFrame([(None, None, None)], docs.schema), labels).collect()
    assert len(one) == 600 and {r.part for r in one} == {""}
