"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.bpe import encode_documents
from pricelab.llm.decontaminate import find_contamination
from pricelab.llm.filter_audit import audit_filters
from pricelab.llm.frequent_lines import apply_line_rules
from pricelab.llm.hidden_markov import score_texts
from pricelab.llm.licences import find_licences
from pricelab.llm.line_quality import fit_line_model, score_quality
from pricelab.llm.near_duplicates import near_duplicates
from pricelab.llm.surrogates import replace_personal_data
from pricelab.llm.text import remainder
from pricelab.llm.toxicity import fit_examples, score_toxicity
from pricelab.llm.warc import archive_round_trip

SURROGATE_KEY = "corpus"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two of three folds."""
    labels = _table(spark, tables_dir, "labels").where(remainder("doc_id", 3) != 1)
    docs = _table(spark, tables_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), fit_line_model(docs, labels))
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document, on sets of four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), size=4)


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, os.environ.get("SURROGATE_KEY", SURROGATE_KEY))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_documents(_table(spark, tables_dir, "documents"), vocabulary_file(), with_ids=False)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a hidden Markov model of six of seven folds."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_texts(docs, docs.where(remainder("doc_id", 7) != 2))
    return scored.select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest, length and record type of every page after a round trip through web archives."""
    return archive_round_trip(_table(spark, tables_dir, "pages"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that are licence notices."""
    return find_licences(_table(spark, tables_dir, "documents"))


def line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text rules and verdict of every document after frequent lines of its source are removed."""
    return apply_line_rules(_table(spark, tables_dir, "documents")).drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four of five folds."""
    docs = _table(spark, tables_dir, "documents")
    index = fit_examples(docs, _table(spark, tables_dir, "labels").where(remainder("doc_id", 5) != 0))
    return score_toxicity(docs, index).select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes in every order of application, per source."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
