"""Reading tables stored under a mart folder.

A table ``name`` lives at ``{root}/{name}.parquet``: a single Parquet file
for an exported snapshot, or a directory of Parquet files (partitioned by
``job_id`` for dimensions and facts) for a mart that loads write to. Tables
are always read with their declared schema, so nothing is inferred and
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import ALL_TABLES, schema_of


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, folder: str | None = None) -> DataFrame:
    """Read a known table with its declared schema, from ``folder`` under ``root`` if it is not stored under its name."""
    reader = spark.read
    if name in ALL_TABLES:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, folder or name))


def read_partitions(spark: SparkSession, root: str, name: str, column: str, values: Iterable, folder: str | None = None) -> DataFrame:
    """The partitions of a stored table for some values of its partition column.

    Lists only their folders, so it takes no longer when the table has many others.
    """
    base = table_path(root, folder or name)
    paths = [path for value in values if path_exists(spark, path := f"{base}/{column}={value}")]
    if not paths:
        # Spark drops what is known to be empty from a plan.
        return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of(name)])
    return spark.read.schema(schema_of(name)).option("basePath", base).parquet(*paths)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether there is a file or folder at ``location``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``name`` is stored under ``root``; asks the file system, which is far quicker than a read."""
    return path_exists(spark, table_path(root, name))
