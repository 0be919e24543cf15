"""Reading CSV files for profiling.

Comma-separated with a header row and doubled-quote escaping; ``NA`` is
missing in every column. Types are inferred unless a schema is given; pass
``schema`` for large inputs, since inference reads the data an extra time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV file or folder of CSV files as a DataFrame."""
    reader = (
        spark.read.option("header", "true")
        .option("nullValue", "NA")
        .option("quote", '"')
        .option("escape", '"')
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
