"""Exact byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one last token in its BPE encoding.
An automaton finds the vocabulary entries that end at each position. The one
that may follow the last token of the prefix before it is stored, and the ids
are read by walking back from the end. Time is linear in the length of a piece.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from pricelab.session import ship_package

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 400_000
NEVER = math.inf


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes with a vocabulary in the tokenizers JSON format."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab = data["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.text_of = {i: raw(t) for t, i in vocab.items() if t not in self.added}
        self.text_of |= {i: t.encode() for t, i in self.added.items()}
        self.rank, self.made = {}, {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank[a, b] = rank
            self.made.setdefault(whole, (rank, a, b))
        self.ends = ahocorasick.Automaton()
        for i, text in self.text_of.items():
            if i not in self.added.values():
                self.ends.add_word(text.decode("latin-1"), (i, len(text)))
        self.ends.make_automaton()
        self.split = regex.compile(PIECES)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge while ``token`` was built, each with the merge that used it up."""
        out, used = [(token, NEVER)], self.made.get(token)
        while used:
            token = used[side]
            out.append((token, used[0]))
            used = self.made.get(token)
        return out

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens across their border before both are complete."""
        if (found := self.fits.get((left, right))) is None:
            if len(self.fits) >= CACHED:
                self.fits.clear()
            found = self.fits[left, right] = not any(
                (rank := self.rank.get((a, b), NEVER)) < until_a and rank <= until_b and rank < NEVER
                for a, until_a in self.edge(left, 2) for b, until_b in self.edge(right, 1))
        return found

    def piece(self, text: str) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers."""
        if (ids := self.known.get(text)) is not None:
            return ids
        data = text.encode("utf-8", "replace").decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(data) + 1)
        for end, (token, size) in self.ends.iter(data):
            start = end + 1 - size
            if last[end + 1] is None and (start == 0 or last[start] and self.compatible(last[start][0], token)):
                last[end + 1] = token, start
        ids, at = [], len(data)
        while at:
            token, at = last[at]
            ids.append(token)
        packed = np.array(ids[::-1], "<u4").tobytes()
        if len(text) < 64:
            if len(self.known) >= CACHED:
                self.known.clear()
            self.known[text] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; an added token's own text is that token."""
        parts = self.special.split(text) if self.special else [text]
        return b"".join(np.uint32(self.added[p]).tobytes() if p in self.added else b"".join(map(self.piece, self.split.findall(p)))
                        for p in parts if p)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Token ids of every document and digests of ids and decoded text.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text has no tokens. Repeated rows are encoded each on their own.
    ``vocabulary`` is a path on the submitting machine; its content, a few MB,
    is sent to the executors. ``with_ids`` adds the ids as an array.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(spec.value)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part, rows = batch.iloc[lo:lo + 500], []
                for text in part["text"]:
                    ids = codec.encode(text or "")
                    back = codec.decode(ids).encode("utf-8")
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest(),
                                 *([np.frombuffer(ids, "<u4").astype("int32")] if with_ids else [])))
                out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids])
                out.insert(0, "doc_id", part["doc_id"].array)
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInPandas(run, schema)
