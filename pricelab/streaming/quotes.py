"""Streaming upsert of vendor bars and a streaming lateness monitor.

Both jobs read response files as a stream, keep one aggregate per key in the
state store (no watermark: every row counts however late it arrives) and emit
only the keys a micro-batch changed. Each micro-batch's changes are written to
their own folder, named by batch id, with overwrite; a batch replayed after a
failure rewrites the same folder, so the change log holds each batch once.
The current table is the latest change of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelab.plans.ingest import PRICES, accepted_quotes
from pricelab.schemas import BAR_COLUMNS, QUOTE_SCHEMA
from pricelab.session import broadcast_if_small

MICROS_PER_DAY = 86_400_000_000


def quote_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Vendor responses of a folder as a stream, in file order, with the declared schema.

    What matches ``file_glob`` may be single files or tables of several part files.
    """
    reader = spark.readStream.format("parquet").schema(QUOTE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In braces a plain file name is a pattern too; Spark takes any other streamed path for a folder.
    return reader.load(f"{source_dir.rstrip('/')}/{{{file_glob}}}")


def _changes_writer(changes_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")
    return write


def latest_changes(spark: SparkSession, changes_dir: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest emitted row of every key in a change log."""
    log = spark.read.parquet(changes_dir)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_r"))
    return newest.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def start_bar_upsert(stream: DataFrame, requests: DataFrame, checkpoint_dir: str, changes_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the upsert: accepted rows reduced per (symbol, date) to the winning delivery.

    The winner is the latest arrival, then the largest batch id, then the
    smallest prices and volume; the running winner of each key lives in the
    state store and is re-emitted whenever a later delivery beats it.
    """
    acc = accepted_quotes(stream, broadcast_if_small(requests))
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"),
                     *[(-F.col(c)).alias(f"_n{c}") for c in PRICES + ["volume"]],
                     *[F.col(c) for c in ["year"] + PRICES + ["volume"]])
    best = acc.groupBy("symbol", "date").agg(F.max(order).alias("_b"))
    bars = best.select(F.col("_b.year").alias("year"), "date", "symbol",
                       *[F.col(f"_b.{c}").alias(c) for c in PRICES + ["volume"]])
    w = (bars.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_changes_writer(changes_dir)))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def upserted_bars(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The bar table the upsert maintains: one row per (symbol, date)."""
    return latest_changes(spark, changes_dir, ["symbol", "date"], BAR_COLUMNS)


def start_late_monitor(stream: DataFrame, checkpoint_dir: str, changes_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the monitor: rows per (delivered symbol, UTC arrival day) and the worst lateness.

    Lateness is the days from a bar's date to its arrival day; nothing is
    dropped for being late.
    """
    arrival = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    rows = stream.withColumn("arrival_day", arrival)
    agg = rows.groupBy("symbol", "arrival_day").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.datediff("arrival_day", "date")).alias("max_lag_days"))
    w = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_changes_writer(changes_dir)))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def monitor_table(spark: SparkSession, changes_dir: str) -> DataFrame:
    return latest_changes(spark, changes_dir, ["symbol", "arrival_day"],
                          ["symbol", "arrival_day", "rows", "max_lag_days"])
