"""The load audit table: status events appended per run, folded into states.

Each run appends a RUNNING event when it starts and a COMPLETED or FAILED
event when it ends. A run with only its RUNNING event stopped part way (or
is still going). Events stored twice count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOB_NAME = "ETL Process"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"


def _status_priority():
    """Lower wins when a job has several events: a final state beats RUNNING."""
    return F.when(F.col("status").isin(COMPLETED, FAILED), 0).otherwise(1)



def job_states(jobs: DataFrame) -> DataFrame:
    """One row per job with its current state and the figures of that event."""
    ranked = jobs.withColumn("_priority", _status_priority())
    event = F.struct(
        "status", "end_time", "records_processed", "errors_count", "error_details"
    )
    folded = ranked.groupBy("job_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("start_time").alias("start_time"),
        F.min_by(event, F.col("_priority")).alias("_event"),
    )
    return folded.select(
        "job_id",
        "job_name",
        F.col("_event.status").alias("status"),
        "start_time",
        F.col("_event.end_time").alias("end_time"),
        F.col("_event.records_processed").alias("records_processed"),
        F.col("_event.errors_count").alias("errors_count"),
        F.when(F.col("_event.status") == FAILED, F.col("_event.error_details")).alias(
            "error_details"
        ),
    )


def status_event(
    job_id: str,
    status: str,
    start_time: dt.datetime,
    end_time: dt.datetime | None = None,
    records_processed: int = 0,
    errors_count: int = 0,
    error_details: str | None = None,
) -> tuple:
    """One etl_jobs row, in the table's column order."""
    return (
        job_id,
        JOB_NAME,
        status,
        start_time,
        end_time,
        records_processed,
        errors_count,
        error_details,
    )
