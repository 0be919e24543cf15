"""Which stored rows belong to the mart.

Loads append their dimension members and facts under their own ``job_id``
and append a COMPLETED status event last. Rows written under a job that
never completed (it failed, or stopped part way) stay on disk but are not
part of the mart; every reader goes through these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 32


def completed_jobs(jobs: DataFrame) -> DataFrame:
    """Distinct ids of jobs that have a COMPLETED status event."""
    return jobs.where(F.col("status") == "COMPLETED").select("job_id").distinct()


def mart_rows(table: DataFrame, jobs: DataFrame, key: str | None = None) -> DataFrame:
    """Rows of ``table`` whose ``job_id`` completed, all columns kept in order.

    A left semi join against the (small) set of completed job ids; adaptive
    execution broadcasts that set when its measured size allows. However few ids
    it holds, a broadcast takes a whole memory page on the driver and on every
    executor. Work that is repeated often names a ``key`` column instead: then
    nothing is broadcast, and the rows of a large job are dealt over ``PARTS`` parts by their key.
    """
    done = completed_jobs(jobs).select(F.col("job_id").alias("_done_job"))
    if key is None:
        return table.join(done, table["job_id"] == done["_done_job"], "left_semi")
    done = done.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    same = (F.col("job_id") == F.col("_done_job")) & (F.pmod(F.hash(key), F.lit(PARTS)) == F.col("_of"))
    return table.join(done.hint("merge"), same, "left_semi")
