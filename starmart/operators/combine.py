"""Putting one-row aggregates side by side without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(frames: Sequence[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row DataFrames.

    The frames (whose column names must differ) are stacked with the missing
    columns NULL and folded with ``first(ignorenulls)``, which keeps each
    frame's values. A NULL value stays NULL.
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    names = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
