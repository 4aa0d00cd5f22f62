"""Where jobs keep the files they write, and safe broadcasting.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that a lost executor never loses a written table. Only a local session with
no such setting gets a folder of its own.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.settings import BROADCAST_MAX_ROWS

_LOCAL_DIRS: dict[str, str] = {}
_SHIPPED: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        key = sc.applicationId
        if key not in _LOCAL_DIRS:
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="pricelab-")
        path = _LOCAL_DIRS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/pricelab/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the shared folder and read it back, for rows that several passes need."""
    path = fresh_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, bound_rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when a known upper bound on its rows is within ``max_rows``;
    with no bound, fall back to counting it (see :func:`broadcast_if_small`)."""
    if bound_rows is None:
        return broadcast_if_small(df, max_rows)
    return F.broadcast(df) if bound_rows <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged, so the planner shuffles
    it (or adaptive execution converts the join at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application.

    Stages that run Python on executors (grouped fits, partial moments,
    p-values) unpickle functions by module name, so the workers need the
    package; this does what ``--py-files`` does for a submitted job. The
    archive is built in memory and stored in the shared folder.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, str(path.relative_to(pkg.parent)))
    target = f"{fresh_dir(spark, 'pyfiles')}/pricelab.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    out = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
