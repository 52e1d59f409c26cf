"""Where jobs keep durable intermediate state.

Jobs that write tables or cut lineage need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; we read it from the
session.  Only a local-mode session without that setting (tests, a laptop)
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "tempolake"
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output of this session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix=f"{_PREFIX}-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{_PREFIX}-runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile gives its shuffle files back when it is done, not when the driver collects its garbage."""
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder of this run, in place of what the run wrote there before, and read it back."""
    with _shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps start from the files, so a lost executor costs them nothing and
    several readers see the same rows.
    """
    return stored_at(df, run_dir(df.sparkSession, name))
