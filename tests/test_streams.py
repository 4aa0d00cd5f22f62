"""Streaming jobs: final tables equal batch answers, also across a stop and restart."""

import pyarrow.parquet as pq

from pricelab import jobs, session
from pricelab.streaming import quotes as streams
from tests.frames import data_dir, same_rows


def _split_source(spark, d, parts=4):
    """Copy the response table into several files of one folder, in arrival order."""
    src = session.fresh_dir(spark, "landing")
    import os
    os.makedirs(src)
    table = pq.read_table(f"{d}/quote_fetches.parquet")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{src}/quote_fetches_{i:03d}.parquet")
    return src, [f"quote_fetches_{i:03d}.parquet" for i in range(parts)]


def test_monitor_counts_each_row_once_across_restart(spark):
    d = data_dir("sf0.01")
    src, _ = _split_source(spark, d, parts=3)
    work = session.fresh_dir(spark, "monitor")
    first = streams.quote_stream(spark, src, "quote_fetches_000.parquet")
    streams.start_late_monitor(first, f"{work}/checkpoint", f"{work}/changes").awaitTermination()
    full = streams.quote_stream(spark, src, "quote_fetches_*.parquet", files_per_batch=1)
    streams.start_late_monitor(full, f"{work}/checkpoint", f"{work}/changes").awaitTermination()
    total = streams.monitor_table(spark, f"{work}/changes").groupBy().sum("rows").first()[0]
    assert total == jobs._quotes(spark, d).count()


def test_streams_read_a_table_of_several_part_files(spark):
    d = data_dir("sf0.001")
    landing = session.fresh_dir(spark, "parts")
    for name in ("quote_fetches", "fetch_requests"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    for job in (jobs.late_quote_monitor, jobs.quote_stream_ingest):
        got, want = job(spark, landing).toPandas(), job(spark, d).toPandas()
        assert len(want) and same_rows(got, want) is None
