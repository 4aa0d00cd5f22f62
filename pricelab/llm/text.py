"""Words, shingles and hashes of whole texts, and small helpers for hot keys and stored tables."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.session import fresh_dir

CACHED_WORDS = 500_000
SALTS = 8
WORD = r"[^\x20\x09-\x0D]+"


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to ``CACHED_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one shingle, no words give none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - size + 1 + i]
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)


def multipliers(count: int, seed: int = 7) -> np.ndarray:
    """Odd 64-bit factors, one permutation of the hashes for each signature coordinate."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_hot(rows: DataFrame, groups: DataFrame, key: str, spread: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to one row per key in ``groups``; a hot key's rows go to ``SALTS`` tasks by ``spread``."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once a row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable split of documents into folds."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor
