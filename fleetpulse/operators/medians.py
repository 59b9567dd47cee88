"""Exact medians that never hold a whole group in memory.

A median is the mean of the values ranked floor((n + 1) / 2) and floor(n / 2) + 1
among the group's n non-null values. Ranking is a window sort, which spills to disk,
so a very large group costs time but cannot exhaust memory, unlike a collecting
percentile aggregate. Windows that share a partitioning reuse its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank(m: str) -> str:
    return f"_rank_{m}"


def _count(m: str) -> str:
    return f"_count_{m}"


def with_median_ranks(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rank each measure within its group (nulls last) and count its non-null values."""
    for m in measures:
        w = Window.partitionBy(*keys).orderBy(F.col(m).asc_nulls_last())
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        df = (df.withColumn(_rank(m), F.row_number().over(w))
              .withColumn(_count(m), F.count(m).over(whole)))
    return df


def median_agg(m: str) -> Column:
    """Aggregate giving the exact median of ``m`` after ``with_median_ranks``."""
    n, rank = F.col(_count(m)), F.col(_rank(m))
    lower = F.floor((n + F.lit(1)) / F.lit(2))
    upper = F.floor(n / F.lit(2)) + F.lit(1)
    return F.avg(F.when((rank == lower) | (rank == upper), F.col(m).cast("double")))
