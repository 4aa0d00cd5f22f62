"""A hidden Markov language model over words.

Latent states emit word classes, and a class emits its words by their corpus
frequency, so the likelihood is exact for the whole vocabulary while a state's
table stays small. Baum-Welch adds up expected counts over partitions; the
scaled forward recursion gives the probability of a whole text. Each text ends
with an end mark, which is a word of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import WordHashes, split_words, stored
from pricelab.session import ship_package

STATES = 6
CLASSES = 8192
ROUNDS = 5
BLOCK = 64
FREQUENT = 200_000
PRIOR = 0.5
END = b"\n"


def _hashed(hashes: WordHashes, text: str | None) -> np.ndarray:
    return hashes.of([*split_words(text), END])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word's 64-bit hash occurs in all texts, ends included."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            words, n = np.unique(np.concatenate([_hashed(hashes, t) for t in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def start_model() -> dict[str, np.ndarray]:
    """States that mostly stay, with classes spread unevenly over them so that they can part."""
    emit = np.random.default_rng(3).uniform(0.5, 1.5, (CLASSES, STATES))
    return {"start": np.full(STATES, 1 / STATES), "emit": emit / emit.sum(0),
            "move": np.eye(STATES) * 0.9 + 0.1 / STATES}


def expected_counts(model: dict[str, np.ndarray], classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected emissions, moves and starts of blocks of up to ``BLOCK`` words, as rows of one table."""
    length = np.diff(np.append(first, len(classes)))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = [int((length > t).sum()) for t in range(int(length.max()))]
    emit, move = model["emit"][classes], model["move"]
    ahead, behind, moves = np.empty_like(emit), np.ones_like(emit), np.zeros_like(move)
    for t, n in enumerate(active):
        at = first[:n] + t
        now = emit[at] * (ahead[at - 1] @ move if t else model["start"])
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        later = emit[at] * behind[at]
        back = later @ move.T
        scale = 1 / (ahead[at - 1] * back).sum(1, keepdims=True)
        moves += move * ((ahead[at - 1] * scale).T @ later)
        behind[at - 1] = back / back.sum(1, keepdims=True)
    state = ahead * behind
    state /= state.sum(1, keepdims=True)
    seen = np.stack([np.bincount(classes, state[:, s], CLASSES) for s in range(STATES)], 1)
    return np.vstack([seen, moves, state[first].sum(0)])


def train(docs: DataFrame) -> dict[str, np.ndarray]:
    """Baum-Welch over all texts, cut into blocks of ``BLOCK`` words."""
    model = start_model()

    def to_classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for lo in range(0, len(batch), 500):
                yield pd.DataFrame({"classes": [(_hashed(hashes, t) % np.uint64(CLASSES)).astype("<u2").tobytes()
                                                for t in batch["text"].iloc[lo:lo + 500]]})

    texts = stored(docs.select("text").mapInPandas(to_classes, "classes binary"), "classes")
    for _ in range(ROUNDS):
        def run(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            total = np.zeros((CLASSES + STATES + 1, STATES))
            for batch in batches:
                for lo in range(0, len(batch), 500):
                    parts = [np.frombuffer(c, "<u2") for c in batch["classes"].iloc[lo:lo + 500]]
                    ends = np.cumsum([0, *map(len, parts)])
                    first = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(ends, ends[1:])])
                    total += expected_counts(model, np.concatenate(parts).astype(np.int64), first)
            yield pd.DataFrame({"row": np.arange(len(total)), **{f"s{s}": total[:, s] for s in range(STATES)}})

        sums = texts.mapInPandas(run, "row int, " + ", ".join(f"s{s} double" for s in range(STATES)))
        rows = sums.groupBy("row").agg(*(F.sum(f"s{s}").alias(f"s{s}") for s in range(STATES))).orderBy("row").toPandas()
        if not len(rows):
            break
        table = rows.drop(columns="row").to_numpy()
        emit, move, start = table[:CLASSES] + 0.01, table[CLASSES:-1] + 0.01, table[-1] + 0.01
        model = {"emit": emit / emit.sum(0), "move": move / move.sum(1, keepdims=True), "start": start / start.sum()}
    return model


def sequence_log10(model: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each sequence of classes, by the scaled forward recursion."""
    length = np.array([len(t) for t in texts])
    order = np.argsort(-length, kind="stable")
    first, flat = (np.cumsum(length) - length)[order], np.concatenate(texts)
    active = np.searchsorted(-length[order], -np.arange(length.max()), "left")
    total, state = np.zeros(len(texts)), np.tile(model["start"], (len(texts), 1))
    for t, n in enumerate(active):
        now = model["emit"][flat[first[:n] + t]] * (state[:n] @ model["move"] if t else state[:n])
        scale = now.sum(1)
        total[:n] += np.log10(scale)
        state = now / scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model of the texts in ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one unigram)
    and score, both log10 probabilities. A null or empty text is its end mark
    alone. Words not seen in training share their class's unseen mass. Counts of
    the ``FREQUENT`` most frequent words are sent to all tasks, others are joined.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = stored(count_words(training), "words")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = int(sums[0]), int(sums[1])
    by_class = counts.groupBy(((F.col("word") % CLASSES + CLASSES) % CLASSES).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    mass = np.full(CLASSES, PRIOR)
    mass[by_class["c"].astype(int)] += by_class["n"] + PRIOR * by_class["v"]
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    model = spark.sparkContext.broadcast((train(training), np.log10(mass), top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hidden, masses, words, seen = model.value
        hashes = WordHashes()
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.iloc[lo:lo + 500]
                texts = [_hashed(hashes, t) for t in part["text"]]
                classes = [(t % np.uint64(CLASSES)).astype(np.int64) for t in texts]
                scores, rows = sequence_log10(hidden, classes), []
                for row, score, text, c in zip(part["row"], scores, texts, classes):
                    text = text.view(np.int64)
                    at = np.minimum(np.searchsorted(words, text), max(len(words) - 1, 0))
                    known = words[at] == text if len(words) else np.zeros(len(text), bool)
                    n = seen[at[known]]
                    rows.append((row, len(text), int(known.sum()), float(np.log10(n + 1).sum()),
                                 float(score - masses[c].sum() + np.log10(n + PRIOR).sum()), text[~known]))
                yield pd.DataFrame(rows, columns=["row", "n_tokens", "known", "base", "model", "rare"])

    numbered = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    scored = stored(numbered.mapInPandas(run, "row long, n_tokens long, known long, base double, model double, rare array<long>")
                    .dropDuplicates(["row"]), "scores")
    rare = scored.select("row", F.explode("rare").alias("word"))
    found = (rare.join(counts, "word").groupBy("row")
             .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("base_more"),
                  F.sum(F.log10(F.col("n") + PRIOR) - F.log10(F.lit(PRIOR))).alias("model_more")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    result = scored.join(found, "row", "left").select(
        "row", "n_tokens", (F.col("known") + zero("more")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("base_more") - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        (F.col("model") + F.size("rare") * F.log10(F.lit(PRIOR)) + zero("model_more")).alias("score"))
    return numbered.select("doc_id", "row").join(result, "row").drop("row")
