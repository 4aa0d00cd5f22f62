"""Benchmark items hidden in long documents, by size-partitioned MinHash containment search.

Items are grouped by the power of two that bounds their number of shingles.
A document is cut into overlapping windows of a length that suits each group,
so that an item and the window that holds it are of like size and their MinHash
values collide often. Items that collide are confirmed by exact containment.
Shingles that no item holds cannot count towards any item, so they are dropped
before the search; most documents end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import WordHashes, multipliers, shingles, split_words
from pricelab.session import ship_package

COORDINATES = 48
BLOCK_ITEMS = 20_000


class ItemIndex:
    """MinHash postings of a block of items, one group for each size class."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        hashes, self.factors = WordHashes(), multipliers(COORDINATES, seed=11)
        self.size, self.ids, self.sets, grouped = size, [], [], {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for item_id, text in items:
            words = hashes.of(split_words(text))
            found = np.unique(shingles(words, size))
            if 0 < len(words) < size:
                self.short.setdefault(len(words), {}).setdefault(int(found[0]), []).append(item_id)
            elif len(words):
                grouped.setdefault(int(len(found)).bit_length(), []).append(len(self.ids))
                self.ids.append(item_id)
                self.sets.append(found)
        self.groups = {}
        for group, members in grouped.items():
            least = np.array([[(self.sets[m] * f).min() for m in members] for f in self.factors])
            order = np.argsort(least, axis=1)
            self.groups[group] = np.take_along_axis(least, order, 1), np.array(members)[order]
        self.known = np.unique(np.concatenate([*self.sets, np.zeros(0, np.uint64)]))
        bits = len(self.known).bit_length() + 4
        self.shift = np.uint64(64 - bits)
        self.marks = np.zeros(1 << bits, bool)
        self.marks[self.known >> self.shift] = True

    def _held_by_items(self, found: np.ndarray) -> np.ndarray:
        """The shingles that some item holds, in their order. ``marks`` rules out most others without a search."""
        found = found[self.marks[found >> self.shift]]
        if not len(found):
            return found
        return found[self.known[np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)] == found]

    def search(self, words: np.ndarray, percent: int) -> list[tuple[int, float]]:
        """Items with at least ``percent`` of their shingles in a document of these word hashes, and the share found."""
        out = []
        for length, items in self.short.items():
            if len(words) >= length:
                keys = np.fromiter(items, np.uint64, len(items))
                out += [(item_id, 1.0) for key in np.intersect1d(shingles(words, length), keys).tolist() for item_id in items[key]]
        found = self._held_by_items(shingles(words, self.size)) if len(words) >= self.size else words[:0]
        return out + self._long_items(found, percent) if len(found) else out

    def _long_items(self, found: np.ndarray, percent: int) -> list[tuple[int, float]]:
        candidates: set[int] = set()
        for row, factor in enumerate(self.factors):
            values = found * factor
            for group, (least, members) in self.groups.items():
                step = 1 << group
                blocks = np.minimum.reduceat(values, np.arange(0, len(values), step))
                windows = np.unique(np.minimum(blocks, np.append(blocks[1:], blocks[-1])))
                lo, hi = np.searchsorted(least[row], windows), np.searchsorted(least[row], windows, "right")
                for a, b in zip(lo[hi > lo], hi[hi > lo]):
                    candidates.update(members[row, a:b].tolist())
        whole, out = np.unique(found), []
        for m in sorted(candidates):
            at = np.minimum(np.searchsorted(whole, self.sets[m]), len(whole) - 1)
            shared = int((whole[at] == self.sets[m]).sum())
            if 100 * shared >= percent * len(self.sets[m]):
                out.append((self.ids[m], shared / len(self.sets[m])))
        return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) for each benchmark item found in a document.

    An item is found when the document holds ``percent`` or more of its distinct
    ``size``-word shingles; an item with fewer words is found wherever its words
    follow each other. Null, empty and blank texts match nothing.
    Rows with a null id are ignored. Repeated rows give one result. Items are read
    in blocks of ``BLOCK_ITEMS``, each held against all documents, so memory is
    bounded however many items there are.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def hits(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index, hashes = ItemIndex(shared.value, size), WordHashes()
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for hit in index.search(hashes.of(split_words(text)), percent)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "containment"])

        return (docs.where("doc_id is not null").select("doc_id", "text")
                .mapInPandas(run, "doc_id long, item_id long, containment double"))

    out, block = None, []
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for row in rows.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            out, block = hits(block) if out is None else out.unionByName(hits(block)), []
    if block or out is None:
        out = hits(block) if out is None else out.unionByName(hits(block))
    return out.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
