"""Cutting lineage between stages of a long plan.

Layout discovery reuses its intermediate tables many times (the header of every
sheet feeds labels, data rows, roles, id inference and sheet choice). Written out as
one plan tree, that sharing unfolds into thousands of exchanges. ``stage`` writes such
a table once and lets later steps read it.

With ``spark.checkpoint.dir`` set (a shared folder on a cluster), the table is written
there as Parquet and read back: one job, durable, it survives lost executors, and the
reader gets file-size statistics that adaptive execution uses to pick join strategies.
Without a checkpoint folder (a local session), the table is persisted to memory and
disk instead and is recomputed from its lineage if a block is lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder (``spark.checkpoint.dir``), or None."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` once and return a DataFrame that reads the stored copy."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/ledgerline/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """Identity of input datasets: every file's path, length and modification time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((path, None))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out, key=str))


# Staged tables of this process, keyed by application, input identity and table name.
_STAGED: dict[tuple, DataFrame] = {}


def stage_once(key: tuple, build) -> DataFrame:
    """Stage ``build()`` once per key; later calls with the same key read the stored copy.

    The key must identify the inputs completely (see ``input_fingerprint``), so a changed
    input never reuses an old table.
    """
    hit = _STAGED.get(key)
    if hit is None:
        hit = stage(build(), key[-1])
        _STAGED[key] = hit
    return hit
