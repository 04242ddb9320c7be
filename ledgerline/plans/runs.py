"""Complete runs: outputs that readers see as a whole or not at all.

A run writes its datasets to a folder of its own and then publishes a manifest that lists them. Readers
take the datasets of the last manifest. Until it is there, they see the run before; a run that fails is
never seen. What a run no longer lists, such as a month without rows, is gone for readers, although no
file was deleted. Folders that no manifest of interest lists can be removed at leisure.

A manifest may also point to datasets of earlier runs, so that a run need only write what changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import path_exists


@dataclass(frozen=True)
class Run:
    """One run below an output folder; later runs have larger names."""

    out_dir: str
    name: str

    @property
    def folder(self) -> str:
        return f"{self.out_dir}/runs/{self.name}"

    def publish(self, manifest: DataFrame) -> DataFrame:
        """Makes this run the current one; the manifest is one file, which appears at once.

        Its few rows are brought together by a shuffle, so that whatever counts them still runs in many tasks.
        """
        path = f"{self.out_dir}/published/run={self.name}"
        manifest.repartition(1).write.parquet(path)
        return manifest.sparkSession.read.schema(manifest.schema).parquet(path)


def start(out_dir: str) -> Run:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return Run(out_dir.rstrip("/"), f"{now}-{uuid.uuid4().hex[:8]}")


def current(spark: SparkSession, out_dir: str) -> Run | None:
    """The last published run, if there is one."""
    path = f"{out_dir.rstrip('/')}/published"
    if not path_exists(spark, path):
        return None
    listed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/run=*/_SUCCESS"))
    names = sorted(f.getPath().getParent().getName().removeprefix("run=") for f in files)
    return Run(out_dir.rstrip("/"), names[-1]) if names else None


def manifest(spark: SparkSession, run: Run) -> DataFrame:
    """What a published run consists of."""
    return spark.read.parquet(f"{run.out_dir}/published/run={run.name}")
