"""From raw documents to token ids: filter, deduplicate, decontaminate, replace personal data, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.bpe import encode_documents
from pricelab.llm.decontaminate import find_contamination
from pricelab.llm.jobs import SURROGATE_KEY, vocabulary_file
from pricelab.llm.line_quality import fit_line_model, score_quality
from pricelab.llm.near_duplicates import near_duplicates
from pricelab.llm.surrogates import replace_personal_data
from pricelab.llm.text import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, learnt from all labels, scores 0.5 or more."""
    model = fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where("quality_score >= 0.5").drop("quality_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies; of rows that repeat an id, one stays."""
    others = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def replace_identities(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and their length brought up to date."""
    out = replace_personal_data(docs, os.environ.get("SURROGATE_KEY", SURROGATE_KEY))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, vocabulary_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("surrogates", replace_identities),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is stored as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
