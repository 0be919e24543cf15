"""Session helpers: where jobs may write their scratch and run folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local session without one gets a
    fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        base = tempfile.mkdtemp(prefix="starmart-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, named after ``label``."""
    return f"{shared_dir(spark)}/starmart/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    What is read survives the loss of executors without repeating the work behind it.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't need each other at the same time; their results, in order.

    Small Spark jobs spend most of their time on planning and commits, which leaves
    the cluster idle. All steps have ended before the first error is raised.
    """
    in_thread = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(in_thread(step)) for step in steps]
    return [step.result() for step in running]


@contextmanager
def work_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for intermediate tables, created on entry and removed on exit."""
    folder = new_work_dir(spark, label)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    try:
        yield folder
    finally:
        store.delete(path, True)
