"""Bounded samples whose size does not depend on the number of partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled(df: DataFrame, most: int, *key: str | Column) -> DataFrame:
    """About ``most`` rows of ``df`` by a hash of ``key``, or all of them if there are no more.

    Rows are counted and then filtered where they are. Taking the first rows of an
    order instead would bring that many from every partition to one place.
    """
    n = df.count()
    if n <= most:
        return df
    return df.where(F.xxhash64(*key) < F.lit(int(2**64 * most / n) - 2**63))
