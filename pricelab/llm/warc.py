"""Web archives written and read as streams of payload chunks.

A payload travels as (record, chunk number) rows, so neither side holds a whole
record. The writer stores WARC 1.1 records, each its own gzip member. A payload
seen before becomes a revisit record that names the first one. The reader
returns chunk rows with the digest of all bytes so far.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import join_hot, stored
from pricelab.session import fresh_dir, ship_package

CHUNK = 1 << 18
LEAST_REVISIT = 1000


def _records(pages: DataFrame) -> DataFrame:
    """One row per page with its payload, digest, and the page whose record it revisits."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    firsts = (rows.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    return (join_hot(rows, firsts, "digest", spread="page_id")
            .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their paths.

    A null html is an empty payload. Of equal payloads of ``LEAST_REVISIT`` bytes or
    more, the largest page_id is stored and the others revisit it. A task that is
    run again writes a new file; only files in the returned table count.
    """
    ship_package(pages.sparkSession)
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("bytes").cast("int") - 1), F.lit(CHUNK))
    data = F.when(F.col("refers_to").isNull(), F.transform(starts, lambda at: F.substring("payload", at + 1, F.lit(CHUNK)))).otherwise(F.array(F.lit(b"")))
    chunks = _records(pages).select("page_id", "url", "digest", "bytes", "refers_to", F.posexplode(data).alias("chunk", "data"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, packer = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, None
        for batch in batches:
            for page, url, digest, size, refers, chunk, data in batch.itertuples(index=False):
                if out is None:
                    store, place = fs.FileSystem.from_uri(folder)
                    store.create_dir(place)
                    out = store.open_output_stream(f"{place}/{path.rsplit('/', 1)[1]}", compression=None)
                if chunk == 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    packer = zlib.compressobj(1, wbits=31)
                    revisit = not pd.isna(refers)
                    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page) else int(page)}>",
                            "WARC-Target-URI": " ".join((url or "").split()), "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}",
                            **({"WARC-Refers-To": f"<urn:page:{int(refers)}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}),
                            "X-Payload-Length": size, "Content-Length": 0 if revisit else size}
                    out.write(packer.compress(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode()))
                out.write(packer.compress(data))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pd.DataFrame({"path": [path]})

    return stored(chunks.mapInPandas(run, "path string"), "archives")


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """Chunk rows of all records in the archives named by ``path``.

    Each row has the record's page_id, type, refers_to, declared digest and length,
    the chunk number and bytes, the SHA-1 and length of the payload so far, and
    whether it is the last. Without ``with_data`` only last chunks are returned,
    without their bytes.
    """
    ship_package(archives.sparkSession)
    columns = ["page_id", "record_type", "refers_to", "declared_digest", "declared_bytes", "chunk", "data", "digest", "bytes_so_far", "last"]
    page = lambda head, name: int(x) if (x := head.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, place = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    while file.readline():
                        head = {}
                        while (line := file.readline().decode().rstrip("\r\n")):
                            name, head[name] = (line.split(": ", 1) + [""])[:2][0], (line.split(": ", 1) + [""])[1]
                        left, chunk, so_far, digest = int(head["Content-Length"]), 0, 0, hashlib.sha1()
                        while True:
                            data = file.read(min(left, CHUNK))
                            digest.update(data)
                            left, so_far = left - len(data), so_far + len(data)
                            if with_data or not left:
                                rows.append((page(head, "WARC-Record-ID"), head["WARC-Type"], page(head, "WARC-Refers-To"),
                                             head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["X-Payload-Length"]), chunk,
                                             data if with_data else None, digest.hexdigest(), so_far, not left))
                                held += len(data) * with_data + 200
                            if held > 1 << 24:
                                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                                rows, held = [], 0
                            if not left:
                                break
                            if not data:
                                raise EOFError(f"{path} ends inside a record")
                            chunk += 1
                        file.read(4)
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism, "path").mapInPandas(
        run, "page_id long, record_type string, refers_to long, declared_digest string, declared_bytes long, chunk int, data binary, digest string, bytes_so_far long, last boolean")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives, read them back and return each record's digest and length.

    A response whose bytes do not match its declared digest fails the job.
    """
    read = read_archives(write_archives(pages, fresh_dir(pages.sparkSession, "warc")), with_data=False)
    whole = (F.col("record_type") == "revisit") | (F.col("digest") == F.col("declared_digest"))
    return read.select("page_id", F.col("declared_bytes").alias("payload_bytes"),
                       F.when(whole, F.col("declared_digest")).otherwise(F.raise_error(F.lit("a record is damaged"))).alias("payload_digest"),
                       "record_type", "refers_to")
