"""How quality filters interact: what each removes in every order, and its fair share of all removals.

Every document is reduced to the set of filters it fails. A coalition of filters
removes the documents that fail any of its members, so a table of 2^n counts per
part of the corpus holds every order of application: a step removes the
difference between two coalitions. Fair shares are Shapley values of that game,
taken from its potential: P(S) = (removed(S) + sum of P(S without i)) / |S|, and a
filter's share is P(all) - P(all without it).
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import stored
from pricelab.session import ship_package

#: The filters of :func:`mark_failures`: few words, repeated words, capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LAST_ID = 2**63 - 1


def text_failures(text: str) -> int:
    """Bits of the filters, other than the copy filter, that a text fails."""
    plain = text.encode()
    words = plain.split()
    capitals = len(plain) - len(plain.translate(None, CAPITALS))
    failed = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * capitals > MOST_CAPITALS_PERCENT * len(text), SYMBOLS.search(text) is not None)
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def mark_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """(id, part, failed, digest) of every row: failure bits without the copy filter, and a digest of the text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), batch.column("part"), pa.array(map(text_failures, texts), pa.int32()),
                                   pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())],
                                  names=["id", "part", "failed", "digest"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    return rows.mapInArrow(run, "id long, part string, failed int, digest binary")


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, failed, n, good, toxic): documents of each part by the exact set of filters they fail.

    All copies are counted as failing the copy filter; then the rows with the
    smallest id of each text are moved back. So a text with many copies is
    combined before the shuffle and its rows never meet.
    """
    marked = stored(mark_failures(docs, part), "failures")
    flags = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = (marked.join(flags, "id", "left").na.fill(0, ["good", "toxic"])
            .groupBy("id", "digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n")))
    first = (rows.groupBy("id", "digest").agg(F.collect_list(F.struct("part", "failed", "good", "toxic", "n")).alias("rows"))
             .groupBy("digest").agg(F.min_by("rows", "id").alias("rows")).select(F.inline("rows")))
    copies = F.col("failed").bitwiseOR(F.lit(COPY))
    sides = (rows.select("part", copies.alias("failed"), "good", "toxic", "n")
             .unionByName(first.select("part", copies.alias("failed"), "good", "toxic", (-F.col("n")).alias("n")))
             .unionByName(first))
    return sides.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                               F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def potentials(removed: np.ndarray) -> np.ndarray:
    """n! times the potential of each coalition (last axis, by bits), given what each coalition removes."""
    n = removed.shape[-1].bit_length() - 1
    scale, out = math.factorial(n), np.zeros_like(removed)
    for coalition in range(1, 1 << n):
        without = [coalition & ~(1 << i) for i in range(n) if coalition >> i & 1]
        out[..., coalition] = (scale * removed[..., coalition] + out[..., without].sum(axis=-1)) // len(without)
    return out


def _steps(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every order of n filters and every step: the filter, and the coalitions before and after it."""
    orders = np.array(list(itertools.permutations(range(n))))
    after = np.cumsum(1 << orders, axis=1)
    return orders.ravel(), (after - (1 << orders)).ravel(), after.ravel()


def audit_orders(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each step of every order of ``filters`` does in each part.

    ``counts`` has part, failed (bits in the order of ``filters``), n, good and
    toxic. One row per part, order and step, those without removals included:
    kept after the step, removed by it, redundant (fails its filter but went
    earlier), unique_fails (fails its filter only), good and toxic documents
    lost, and shapley, the filter's removals summed over all orders.
    """
    ship_package(counts.sparkSession)
    n, names = len(filters), list(filters)

    def removed_by(coalition: int, count: str) -> Column:
        return F.sum(F.when(F.col("failed").bitwiseAND(F.lit(coalition)) != 0, F.col(count)).otherwise(0))

    tables = [F.array(*[removed_by(c, count) for c in range(1 << n)]).alias(count) for count in ("n", "good", "toxic")]
    filter_of, before, after = _steps(n)
    orders = ["".join(names[i] for i in order) for order in itertools.permutations(range(n))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                removed, good, toxic = (np.array(t, np.int64) for t in (row.n, row.good, row.toxic))
                every, gone = len(removed) - 1, removed[after] - removed[before]
                alone, potential = 1 << filter_of, potentials(removed)
                yield pd.DataFrame({
                    "part": row.part, "filter_order": np.repeat(orders, n), "step": np.tile(np.arange(1, n + 1), len(orders)),
                    "kept": row.total - removed[after], "removed": gone, "redundant": removed[alone] - gone,
                    "unique_fails": removed[every] - removed[every - alone], "good_lost": good[after] - good[before],
                    "toxic_lost": toxic[after] - toxic[before], "shapley": potential[every] - potential[every - alone]})

    return counts.groupBy("part").agg(F.sum("n").alias("total"), *tables).mapInPandas(
        run, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
             "good_lost long, toxic_lost long, shapley long")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """:func:`audit_orders` of the five text filters on every row of ``docs``.

    A text fails A with under 50 words, B when under 65 % of its words are distinct,
    C when over 5 % of its characters are A-Z, D when it holds any of ``#$%&*|``, and E
    when a smaller id has the same text. Null texts are empty, a null part is the
    empty string, and a null id comes after all others. Rows that repeat an id
    are counted each. Documents without a label are neither good nor toxic. An
    empty table gives no rows; other columns are not read.
    """
    return audit_orders(count_failures(docs, labels, part))
