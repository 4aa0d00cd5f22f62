"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Documents are posted under the (coordinate, value) pairs of their signatures.
Two documents that agree on enough coordinates must meet within a short prefix
of them, so only the prefix is posted. Documents that meet have their collisions
counted over the whole signature, and what passes is confirmed on full shingle
sets. Long lists are compared block by block inside tasks, which return only the
links that connect their members, so rows do not grow with the square of a list.
Equal sets are merged first, so copies cost one posting.

Signatures and postings are joined by merging. Their rows are far larger and more
numerous than Spark's planner expects of arrays, so it would broadcast tables
that do not fit the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.components import components
from pricelab.llm.text import WordHashes, join_hot, multipliers, shingles, split_words, stored
from pricelab.session import ship_package

COORDINATES = 32
LEAST_MATCHES = 16
SHORT_LIST = 12
#: Rows a block holds for each block of its list or class.
LIST_SHARE = 1024
CLASS_SHARE = 4
#: Rows of 64 bits in the map of wanted documents, at every size of the table.
MAP_ROWS = 1 << 20


def _shingle_set(hashes: WordHashes, text: str | None, size: int) -> np.ndarray:
    return np.unique(shingles(hashes.of(split_words(text)), size))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``docs``: the id, size and fingerprint of its shingle set and its MinHash signature."""
    factors = multipliers(COORDINATES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = _shingle_set(hashes, text, size)
                least = [int((found * f).min() >> np.uint64(33)) for f in factors] if len(found) else []
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), least))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "print", "signature"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, print binary, signature array<int>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, items): the full set of shingle hashes of each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.iloc[lo:lo + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"].array,
                                    "items": [_shingle_set(hashes, t, size).view(np.int64) for t in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, items array<long>")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``wanted``, which names each once.

    A bitmap of hashed ids, never larger than ``MAP_ROWS`` rows, drops most other
    texts where they are read, so they are not shuffled for the exact join. That
    is an inner join, as a semi join would be moved below the bitmap.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MAP_ROWS))
    bits = (wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")))
    likely = (docs.select("doc_id", "text", slot.alias("slot")).withColumn("at", F.shiftright("slot", 6)).join(F.broadcast(bits), "at")
              .where("getbit(bits, cast(slot % 64 as int)) = 1"))
    return likely.select("doc_id", "text").join(wanted, "doc_id")


def _postings(kinds: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key, n): each document under its prefix, with the length of the list, for lists of two or more."""
    prefix = COORDINATES - LEAST_MATCHES + 1
    posted = (kinds.select("doc_id", "n_shingles", F.posexplode(F.slice("signature", 1, prefix)).alias("i", "value"))
              .select("doc_id", "n_shingles", F.xxhash64("i", "value").alias("key")))
    return posted.join(posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").hint("merge"), "key")


def _short_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that meet in a list of up to ``SHORT_LIST``, a < b."""
    near = (F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * percent) & (F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * percent)
    return (postings.where(F.col("n") <= SHORT_LIST).groupBy("key").agg(F.collect_list(F.struct("doc_id", "n_shingles")).alias("docs"))
            .select("docs", F.explode("docs").alias("x")).select("x", F.explode("docs").alias("y"))
            .where((F.col("x.doc_id") < F.col("y.doc_id")) & near)
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())


def _dealt(rows: DataFrame, share: int) -> DataFrame:
    """``rows`` with groups (x, y) in which every two rows of a key meet; ``n`` is the number of rows of the key.

    A key is cut into about sqrt(n / share) blocks and every two blocks form a
    group, so no task holds all rows of a large key.
    """
    return (rows.withColumn("blocks", F.ceil(F.sqrt(F.col("n") / share)).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block <> other")
            .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")))


def _spanning(ids: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> pd.DataFrame:
    """Links (a, b) that join the same members as all links found by ``alike(member, others)``, but fewer than members."""
    links, left = [(ids[:0], ids[:0])], np.arange(len(ids))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            member = queue.pop()
            near = alike(member, left)
            found, left = left[near], left[~near]
            links.append((np.full(len(found), ids[member]), ids[found]))
            queue.extend(found)
    return pd.DataFrame({"a": np.concatenate([a for a, _ in links]), "b": np.concatenate([b for _, b in links])})


def _long_classes(postings: DataFrame, kinds: DataFrame, percent: int) -> DataFrame:
    """(doc_id, component) of documents that longer lists connect by signatures alike."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        coordinates, sizes = np.stack(group["signature"]).T.copy(), group["n_shingles"].to_numpy()

        def alike(one: int, others: np.ndarray) -> np.ndarray:
            same = (coordinates[:, others] == coordinates[:, one:one + 1]).sum(axis=0) >= LEAST_MATCHES
            return same & (np.minimum(sizes[others], sizes[one]) * 100 >= np.maximum(sizes[others], sizes[one]) * percent)

        return _spanning(group["doc_id"].to_numpy(), alike)

    members = postings.where(F.col("n") > SHORT_LIST).select("doc_id", "key", "n").join(kinds.select("doc_id", "n_shingles", "signature").hint("merge"), "doc_id")
    groups = _dealt(members, LIST_SHARE).select("key", "x", "y", "doc_id", "n_shingles", "signature").groupBy("key", "x", "y")
    return components(groups.applyInPandas(run, "a long, b long")).withColumnRenamed("node", "doc_id")


def _class_links(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all documents of a class connected by similar shingle sets."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["items"].map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        kinds, items = np.unique(np.concatenate(group["items"].to_list()), return_inverse=True)

        def alike(one: int, others: np.ndarray) -> np.ndarray:
            held = np.zeros(len(kinds), bool)
            held[items[starts[one]:starts[one] + sizes[one]]] = True
            shared = np.add.reduceat(held[items], starts, dtype=np.int64)[others]
            return shared * 100 >= percent * (sizes[one] + sizes[others] - shared)

        return _spanning(group["doc_id"].to_numpy(), alike)

    members = classes.join(classes.groupBy("component").agg(F.count("*").alias("n")), "component")
    groups = _dealt(members, CLASS_SHARE).select("component", "x", "y", "doc_id").join(sets, "doc_id").groupBy("component", "x", "y")
    return groups.applyInPandas(run, "a long, b long")


def _matches(a: Column, b: Column) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def near_duplicate_links(docs: DataFrame, kinds: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join all near copies with different shingle sets."""
    postings = _postings(kinds)
    left = kinds.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa"))
    right = kinds.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb"))
    pairs = stored(_short_pairs(postings, percent).join(right.hint("merge"), "b").join(left.hint("merge"), "a")
                   .where(_matches(F.col("sa"), F.col("sb")) >= LEAST_MATCHES).select("a", "b"), "pairs")
    classes = stored(_long_classes(postings, kinds, percent), "classes")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(classes.select("doc_id")).distinct()
    sets = stored(shingle_sets(_texts_of(docs, needed), size), "sets")
    shared = F.size(F.array_intersect("ia", "ib"))
    confirmed = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("ib")), "b")
                 .join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("ia")), "a")
                 .where(shared * 100 >= percent * (F.size("ia") + F.size("ib") - shared)).select("a", "b"))
    return confirmed.unionByName(_class_links(classes, sets, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Class of near copies of every document: (doc_id, n_shingles, component_id, kept).

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; classes are the connected components and
    carry their smallest ``doc_id``. A text with fewer words is one shingle; null,
    empty and blank texts have none and are linked with nothing. Repeated rows
    are returned as often as they come. A null ``doc_id`` stands alone, with a
    null class, and is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    every = stored(signatures(docs, size), "signatures")
    kinds = stored(every.where("n_shingles > 0 and doc_id is not null").groupBy("print")
                   .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "kinds")
    classes = components(near_duplicate_links(docs, kinds, size, percent))
    named = (kinds.join(classes.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
             .where("copies > 1 or component is not null")
             .select("print", F.coalesce("component", "doc_id").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (join_hot(every.select("doc_id", "n_shingles", "print"), named.hint("merge"), "print", spread="doc_id")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
