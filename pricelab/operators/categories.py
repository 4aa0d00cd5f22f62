"""Category indexes and one-hot vectors with pyspark.ml encoders."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_category_encoder(df: DataFrame, col: str) -> PipelineModel:
    """Index by descending frequency (ties by ascending string order), null and unseen
    values sharing one extra index, then one slot per known value with the extra
    index encoded as all zeros."""
    indexer = StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCol=f"{col}_idx", outputCol=f"{col}_vec", dropLast=True)
    return Pipeline(stages=[indexer, encoder]).fit(df)


def category_table(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct value plus a null row: ``value``, ``idx`` and the one-hot ``vector``."""
    model = fit_category_encoder(df, col)
    values = df.select(F.col(col)).where(F.col(col).isNotNull()).distinct() \
               .unionByName(df.sparkSession.range(1).select(F.lit(None).cast("string").alias(col)))
    out = model.transform(values)
    return out.select(F.col(col).alias("value"), F.col(f"{col}_idx").cast("int").alias("idx"),
                      vector_to_array(F.col(f"{col}_vec")).alias("vector"))
