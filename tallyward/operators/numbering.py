"""Ranking and row numbering that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    named_struct,
    row_number,
    struct,
)


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    skip: int = 0,
    block_size: int = 10_000,
) -> DataFrame:
    """Add a 1-based ``row_num`` within each group and drop each group's first ``skip`` rows.

    Rows are sorted by ``order_by`` descending, nulls last. Duplicates are collapsed to counts before the shuffle and
    expanded again in blocks across tasks. Each group is sorted in subgroups, one per value of the first sort column
    (such as a load timestamp); only the subgroup sizes are processed in a single task.
    """
    first_sort_col, *other_sort_cols = order_by
    row_ranges = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    row_ranges = row_ranges.withColumn(
        "_part",
        named_struct(lit("group"), struct(*group_cols), lit("lead"), first_sort_col),
    )

    offset_window = Window.partitionBy("_part.group").orderBy(desc("_part.lead"))
    offset = (
        F.sum("_size")
        .over(offset_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before")
    )
    offsets = (
        row_ranges.groupBy("_part")
        .agg(F.sum("_copies").alias("_size"))
        .select("_part", offset)
    )
    cumulative_window = (
        Window.partitionBy("_part")
        .orderBy(*map(desc, other_sort_cols))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_ranges = (
        row_ranges.withColumn("_last", F.sum("_copies").over(cumulative_window))
        .join(offsets.filter("_before IS NOT NULL"), "_part", "left")
        .withColumn("_last", expr("_last + coalesce(_before, 0)"))
        .filter(col("_last") > skip)
    )
    block_starts = (
        f"sequence(greatest(_last - _copies, {skip:d}) + 1, _last, {block_size:d})"
    )
    blocks = row_ranges.withColumn("_first", explode(expr(block_starts))).repartition(
        *group_cols, "_first"
    )
    row_numbers = expr(f"sequence(_first, least(_last, _first + {block_size - 1:d}))")
    return blocks.select(*df.columns, explode(row_numbers).alias("row_num"))
