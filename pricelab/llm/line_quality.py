"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its own words and those of the
lines around it; transitions tie neighbouring labels together. A document's
score is the mean marginal probability of a good line, weighted by length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.session import ship_package

SAMPLE_DOCUMENTS = 4_000
SAMPLE_LINES = 200_000
STEPS = 250
MARKS = re.compile(r"[#*$%&|<>{}=_~^@\\]+")
PUNCTUATION = re.compile(r"[!?.,;:]{2,}")
OWN = 14


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each line, and the line lengths in characters (at least 1)."""
    seen, rows, lengths = set(), [], []
    for line in (text or "").split("\n"):
        words = line.split()
        n, chars = len(words), max(len(line), 1)
        marks = sum(map(len, MARKS.findall(line)))
        upper = sum(map(str.isupper, words))
        varied = len(set(words)) / n if n else 1.0
        rows.append((1.0, n == 0, np.log1p(n) / 5, n < 4, min(marks / max(n, 1), 3.0), marks > 0.3 * n, upper / max(n, 1), upper > 0.5 * n,
                     len(PUNCTUATION.findall(line)) / max(n, 1), min(chars / max(n, 1), 30) / 10, (1 - varied), varied < 0.5,
                     n > 0 and line in seen, line.rstrip()[-1:] in set(".!?")))
        seen.add(line)
        lengths.append(chars)
    own = np.array(rows, float)
    none = np.zeros((1, OWN))
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]), np.array(lengths, float)


def chain_marginals(good: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of label 1 for every line and expected label changes, by scaled forward-backward.

    ``good`` holds the log-odds of all lines, chain after chain; ``counts`` the
    lines of each chain; ``moves`` the 2 x 2 log potentials between neighbours.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    lengths, step = counts[order], np.exp(moves)
    top = np.maximum(good, 0)
    emit = np.stack([np.exp(-top), np.exp(good - top)], 1)
    ahead, behind, active = np.empty_like(emit), np.ones_like(emit), [int((lengths > t).sum()) for t in range(lengths.max())]
    for t, n in enumerate(active):
        at = first[:n] + t
        now = emit[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] = now / now.sum(1, keepdims=True)
    changes = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        later = emit[at] * behind[at]
        back = later @ step.T
        pair = ahead[at - 1][:, :, None] * step * later[:, None, :]
        changes += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        behind[at - 1] = back / back.sum(1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(1), changes


def fit_chain(features: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that maximise the penalised likelihood of the line labels (Adam)."""
    size = features.shape[1]
    theta, mean, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    starts = np.zeros(len(labels), bool)
    starts[np.cumsum(counts) - counts] = True
    seen = np.zeros((2, 2))
    inner = np.flatnonzero(~starts)
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    for i in range(1, STEPS + 1):
        marginal, changes = chain_marginals(features @ theta[:size], counts, theta[size:].reshape(2, 2))
        slope = np.concatenate([features.T @ (labels - marginal), (seen - changes).ravel()]) / len(labels) - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    return theta[:size], theta[size:].reshape(2, 2)


def fit_line_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit on up to ``SAMPLE_DOCUMENTS`` labelled documents, chosen by a hash of their id, and
    ``SAMPLE_LINES`` of their lines. Every line of a document takes the document's label."""
    ship_package(docs.sparkSession)
    known = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_features(t)[0] for t in batch["text"]]
            yield pd.DataFrame({"quality": batch["quality"].array, "n": [len(f) for f in found],
                                "features": [f[:SAMPLE_LINES // 100].astype("float32").tobytes() for f in found]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")
            .mapInPandas(run, "quality int, n int, features binary").collect())
    chains, marks, total = [], [], 0
    for row in rows:
        part = np.frombuffer(row["features"], "float32").reshape(-1, 3 * OWN).astype(float)
        if total + len(part) <= SAMPLE_LINES:
            chains.append(part)
            marks.append(int(row["quality"]))
            total += len(part)
    if len(set(marks)) < 2:
        return np.eye(1, 3 * OWN)[0] * (4.0 if 1 in marks else -4.0 if marks else 0.0), np.zeros((2, 2))
    counts = np.array([len(c) for c in chains])
    return fit_chain(np.vstack(chains), np.repeat(marks, counts), counts)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` rows as (doc_id, text, lang, source, ... as given) with a ``quality_score`` from 0 to 1.

    A null or empty text counts as one empty line. A column of that name in
    ``docs`` is replaced. Repeated rows are scored each on their own.
    """
    ship_package(docs.sparkSession)
    weights, moves = model
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for lo in range(0, len(texts), 1000):
                found = [line_features(t) for t in texts.iloc[lo:lo + 1000]]
                counts = np.array([len(f[1]) for f in found])
                marginal, _ = chain_marginals(np.concatenate([f[0] @ weights for f in found]), counts, moves)
                lengths, first = np.concatenate([f[1] for f in found]), np.cumsum(counts) - counts
                out.append(np.add.reduceat(marginal * lengths, first) / np.add.reduceat(lengths, first))
            yield pd.Series(np.clip(np.concatenate(out), 0, 1) if out else [], dtype=float)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("quality_score", F.pandas_udf(run, "double")("text"))
