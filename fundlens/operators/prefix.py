"""Running sums and exact global positions that no single task has to work out.

A running sum over one key, or a rank over a whole table, would otherwise put all
rows of that key (or of the table) into one task. Here rows are dealt to tasks by
ranges of the whole sort order, so neither a hot key nor a value that many rows
share ends up in one of them. The running sum or row number is taken inside each
part, and what the parts before it hold, a table much smaller than the data, is
added back. The result is exact: where the parts end only changes the balance of work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.tables import interim_table

_UNBOUNDED = Window.unboundedPreceding


def sorted_parts(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` stored in order, with ``_part`` and ``_row``: where each row stands.

    Parts follow the order and are as many as the session's shuffle partitions, or
    fewer for a small table. Rows are numbered from 0 in each part.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the partition above its 33rd bit and the row's place in it below.
    placed = interim_table(ranged.withColumn("_place", F.monotonically_increasing_id()), "sorted")
    return placed.select(
        *df.columns,
        F.shiftright("_place", 33).cast("int").alias("_part"),
        F.col("_place").bitwiseAND((1 << 33) - 1).alias("_row"),
    )


def before_part(group_cols: Sequence[str], total: str) -> Column:
    """Sum of ``total`` over the earlier parts of the same group, in a table with one row per group and part."""
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(_UNBOUNDED, -1)
    return F.coalesce(F.sum(total).over(earlier), F.lit(0))


def running_totals(
    placed: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the same partition with
    ``order_col`` at or before this row's.

    ``placed`` comes from :func:`sorted_parts`, in order of ``partition_cols`` and
    ``order_col``, with one row for each of their values. A caller that has read it
    already can give ``offsets``: the sum before each part (``_offset``, see
    :func:`before_part`) by partition and ``_part``. Partitions that are absent there
    are left out, and its other columns are added. Select partitions in this way or
    afterwards: a join on their key alone would bring all rows of a hot one into one task.
    """
    keys = list(partition_cols)
    if offsets is None:
        cells = placed.groupBy(*keys, "_part").agg(F.sum(value_col).alias("_total"))
        offsets = cells.select(*keys, "_part", before_part(keys, "_total").alias("_offset"))
    inside = Window.partitionBy(*keys, "_part").orderBy(order_col).rowsBetween(_UNBOUNDED, Window.currentRow)
    summed = placed.withColumn("_local", F.sum(value_col).over(inside)).join(offsets, [*keys, "_part"])
    total = (F.col("_local") + F.col("_offset")).alias(out_col)
    return summed.select("*", total).drop("_part", "_row", "_local", "_offset")


def running_sum(
    df: DataFrame, partition_cols: Sequence[str], order_col: str, value_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the same partition with
    ``order_col`` at or before this row's (rows with equal ``order_col`` share one total).

    Rows are first summed per distinct value, map-side, so a value shared by many rows
    costs one row. The :func:`running_totals` of these sums are joined back to the rows,
    where adaptive execution splits a hot key. So ``df`` is read twice. Rows whose
    ``order_col`` or partition is NULL are dropped.
    """
    parts = list(partition_cols)
    sums = df.dropna(subset=[*parts, order_col]).groupBy(*parts, order_col).agg(F.sum(value_col).alias("_sum"))
    totals = running_totals(sorted_parts(sums, *parts, order_col), parts, order_col, "_sum", out_col)
    rest = [c for c in df.columns if c not in parts]
    return df.join(totals.drop("_sum"), [*parts, order_col]).select(*parts, *rest, out_col)


def sorted_positions(
    df: DataFrame,
    value: str,
    key: str,
    descending: bool = False,
    nulls_first: bool = False,
    group_cols: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add ``position``: the 0-based place of each row in its group when ordered by
    ``value`` (ascending unless ``descending``; NULLs last unless ``nulls_first``),
    ties broken by ``key`` ascending.

    One count per part and group tells how many rows come before. Without
    ``group_cols``, or with ``few_groups`` (the caller knows the groups are a short
    fixed list), these counts are about as many as the parts and are broadcast;
    otherwise adaptive execution decides by their measured size.
    """
    groups = list(group_cols)
    by_value = getattr(F.col(value), f"{'desc' if descending else 'asc'}_nulls_{'first' if nulls_first else 'last'}")()
    placed = sorted_parts(df, *groups, by_value, F.col(key).asc())
    counts = placed.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = counts.select(*groups, "_part", (before_part(groups, "_n") - F.col("_first")).alias("_offset"))
    if not groups or few_groups:
        offsets = F.broadcast(offsets)
    return placed.join(offsets, [*groups, "_part"]).select(
        *df.columns, (F.col("_offset") + F.col("_row")).alias("position")
    )
