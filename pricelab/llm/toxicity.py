"""Toxicity by the nearest labelled examples, found exactly in a block-max inverted index.

Texts are TF-IDF vectors over the terms that tell the labels apart. Postings are
kept in blocks of examples with the largest weight of each block, which bounds
the cosine of all its examples: blocks that cannot reach the nearest ones found
so far are skipped. Neighbours vote by their similarity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.session import ship_package

EXAMPLES = 6_000
NEIGHBOURS = 15
BLOCK = 64
LEAST_Z = 4.5
LETTERS = regex.compile(r"\p{L}+")


def _terms(text: str | None) -> Counter:
    return Counter(LETTERS.findall((text or "").lower()))


class ExampleIndex:
    """Labelled examples, searchable by exact cosine."""

    def __init__(self, ids: list[int], labels: list[int], texts: list[Counter]):
        y = np.array(labels, float)
        n, toxic = len(y), y.sum()
        seen, seen_toxic = Counter(), Counter()
        for label, terms in zip(labels, texts):
            seen.update(terms.keys())
            if label:
                seen_toxic.update(terms.keys())
        self.weight = {}
        for term, df in seen.items():
            a, b = seen_toxic[term] / max(toxic, 1), (df - seen_toxic[term]) / max(n - toxic, 1)
            z = abs(a - b) / np.sqrt(max(df / n * (1 - df / n), 1e-9) * (1 / max(toxic, 1) + 1 / max(n - toxic, 1)))
            if z >= LEAST_Z:
                self.weight[term] = float(np.log((1 + n) / (1 + df)) + 1)
        vectors = [self.vector(t) for t in texts]
        order = sorted((i for i in range(n) if vectors[i]), key=lambda i: (sorted(vectors[i]), ids[i]))
        blank = [labels[i] for i in range(n) if not vectors[i]]
        self.prior = (sum(blank) + 0.5) / (len(blank) + 2)
        self.ids, self.labels = [ids[i] for i in order], [labels[i] for i in order]
        self.postings: dict[str, dict[int, tuple[float, list[tuple[int, float]]]]] = {}
        grouped: dict[str, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for at, i in enumerate(order):
            for term, w in vectors[i].items():
                grouped[term][at // BLOCK].append((at, w))
        for term, blocks in grouped.items():
            self.postings[term] = {b: (max(w for _, w in found), found) for b, found in blocks.items()}

    def vector(self, terms: Counter) -> dict[str, float]:
        raw = {t: (1 + np.log(terms[t])) * w for t, w in self.weight.items() if t in terms}
        norm = np.sqrt(sum(w * w for w in raw.values()))
        return {t: float(w / norm) for t, w in raw.items()}

    def nearest(self, query: dict[str, float]) -> list[tuple[float, int]]:
        """The nearest examples as (cosine, position), equal ones by position."""
        bounds: dict[int, float] = defaultdict(float)
        for term, w in query.items():
            for block, (most, _) in self.postings.get(term, {}).items():
                bounds[block] += w * most
        best: list[tuple[float, int]] = []
        for block, bound in sorted(bounds.items(), key=lambda x: (-x[1], x[0])):
            if len(best) == NEIGHBOURS and bound < best[-1][0] - 1e-12:
                break
            found: dict[int, float] = defaultdict(float)
            for term, w in query.items():
                for at, weight in self.postings.get(term, {}).get(block, (0, ()))[1]:
                    found[at] += w * weight
            best = sorted([*best, *((round(s, 12), at) for at, s in found.items())], key=lambda x: (-x[0], x[1]))[:NEIGHBOURS]
        return best

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Share of the neighbours' votes for toxic, drawn to the share among texts without any telling term."""
        near = self.nearest(self.vector(_terms(text)))
        votes = sum(s * s for s, _ in near)
        toxic = sum(s * s * self.labels[at] for s, at in near)
        return (toxic + 0.5 * self.prior) / (votes + 0.5), [self.ids[at] for _, at in near]


def fit_examples(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Index up to ``EXAMPLES`` labelled documents, chosen by a hash of their id."""
    ship_package(docs.sparkSession)
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_terms(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "toxic": batch["toxic"].array,
                                "terms": [list(f) for f in found], "counts": [list(f.values()) for f in found]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
            .mapInPandas(run, "doc_id long, toxic int, terms array<string>, counts array<int>").orderBy("doc_id").toLocalIterator())
    ids, marks, texts = [], [], []
    for row in rows:
        ids.append(row["doc_id"])
        marks.append(row["toxic"])
        texts.append(Counter(dict(zip(row["terms"], row["counts"]))))
    return ExampleIndex(ids, marks, texts)


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """(doc_id, score, evidence) for every row: the score from 0 to 1 and the ids of the nearest examples.

    A text without any telling term, as a null or empty one, has no neighbours and
    gets the share of toxic examples among such texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.score(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": [f[0] for f in found], "evidence": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, evidence array<long>")
