"""Periodic runs of words: stretches in which a text repeats the same few words over and over.

Every word of a run comes back once a period, so a word that is rare in a piece
of text cannot lie in a run there. Texts are split at such words, the pieces are
split again by their own counts until no piece changes, and only what is left is
scanned for repetition at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import multipliers
from pricelab.session import ship_package

#: Periods a run holds at least, and words it holds at least.
REPEATS = 4
SHORTEST = 6


def frequent_pieces(words: np.ndarray, repeats: int = REPEATS, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """(start, end) of the pieces of ``words`` in which every word occurs ``repeats`` times or more."""
    todo, kept = [(0, len(words))], []
    while todo:
        start, end = todo.pop()
        if end - start < shortest:
            continue
        _, kind, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = start + np.flatnonzero(counts[kind] < repeats)
        if len(rare):
            todo.extend(zip([start, *(rare + 1).tolist()], [*rare.tolist(), end]))
        else:
            kept.append((start, end))
    return kept


def _repeating_lags(words: np.ndarray, repeats: int, reach: np.ndarray) -> Iterator[int]:
    """Lags at which ``words`` may hold a run that no run of a shorter period covers.

    A run of period q holds ``repeats - 1`` equal blocks of q words that start at
    multiples of q. Blocks are compared by hashes, n / q of them for lag q, which
    makes about n log n steps for all lags. ``reach`` gives for each word the end
    of the longest run known to hold it.
    """
    base, factor = multipliers(2, seed=13)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), base)]), dtype=np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * factor
    mixed ^= mixed >> np.uint64(29)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed * powers[:-1], dtype=np.uint64)])
    row = repeats - 2
    for lag in range(1, len(words) // repeats + 1):
        blocks = np.diff(sums[::lag])
        equal = blocks[:-1] * powers[lag] == blocks[1:]
        if equal.any():
            found = np.flatnonzero(np.convolve(equal, np.ones(row, int), "valid") == row) * lag
            if (reach[found] < found + (row + 1) * lag).any():
                yield lag


def scan_lags(words: np.ndarray, repeats: int = REPEATS, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, each under its smallest period."""
    runs, reach = [], np.zeros(len(words), np.int64)
    for lag in _repeating_lags(words, repeats, reach):
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        stretches = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2) + [0, lag]
        for start, end in stretches[np.diff(stretches)[:, 0] >= max(shortest, repeats * lag)].tolist():
            if reach[start] < end:
                runs.append((start, end - start, lag))
                reach[start:end] = np.maximum(reach[start:end], end)
    return runs


def runs_of(words: list[bytes], repeats: int = REPEATS, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text, by start, then period."""
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    return sorted((start + at, length, period) for start, end in frequent_pieces(ids, repeats, shortest)
                  for at, length, period in scan_lags(ids[start:end], repeats, shortest))


def find_periodic_runs(docs: DataFrame, repeats: int = REPEATS, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs``: its periodic runs and its text without them.

    A run is a stretch of words with smallest period q, ``shortest`` words and
    ``repeats`` (3 at least) periods or more, that cannot be extended. ``runs`` holds
    (start, length, period), counted in words, by start, then period. ``collapsed``
    joins by single spaces the words that lie in no run after its first q words.
    Words are what lies between ASCII white space, case kept. Null, empty and blank
    texts have no runs and collapse to an empty text. Repeated rows and null ids are
    returned as they come; other columns are not read.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, texts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                runs = runs_of(words, repeats, shortest)
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, runs_type), pa.array(texts, pa.string())],
                                  names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def report_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    shortest period; all its columns are null where there is none. ``runs_sha256``
    covers a line ``start,length,period`` for every run.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("_periods"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    rows = find_periodic_runs(docs).withColumn("best", longest)
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
                       F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(F.lit("")), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
