"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundlens.session import work_dir
from fundlens.sources.tables import stored_table


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Later steps read files that every executor reaches, so losing an executor
    costs no recomputation, and nothing is worked out twice.
    """
    return stored_table(df, f"{work_dir(df.sparkSession, name)}/data")
