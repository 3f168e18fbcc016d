"""Ranking, running aggregates and top-k selection that never sort an unbounded group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.columns import named_exprs, named
from shelfrank.operators.joins import join_skewed
from shelfrank.workspace import materialize


def rank_small_groups(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Add a 1-based ``rank`` per key. Intended for groups that are small by construction."""
    return rows.withColumn(
        "rank",
        F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
        ),
    )


def top_k_per_group(
    rows: DataFrame, key: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their ``rank``.

    Spark applies the group limit in each map task before the shuffle, so a hot key shuffles only ``k``
    rows per task.
    """
    return rank_small_groups(rows, key, order_by).filter(f"rank <= {k}")


def top_k_overall(
    rows: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the global top ``k`` rows, with their ``rank``. Only the top ``k`` rows of each task are merged."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_large_groups(
    rows: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` per key, for groups of any size.

    The input is range-partitioned so that a large group spans several partitions. Rows are numbered
    within each partition, then offset by the group's row count in the preceding ones. Range boundaries
    are sampled, so the partitioned data is materialized to ensure both steps see the same partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(key, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    offset_expr = f"sum(count) OVER (PARTITION BY {key} ORDER BY range_no) - count"
    offsets = (
        partitioned.groupBy(key, "range_no")
        .count()
        .select(key, "range_no", *named(rows_before=offset_expr))
    )
    numbered = partitioned.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(key, "range_no").orderBy(*order_by)),
    )
    with_offsets = join_skewed(
        numbered,
        offsets.filter("rows_before > 0"),
        [key, "range_no"],
        "left",
        nulls_match=True,
    )
    return with_offsets.selectExpr(
        *rows.columns, "int(position + coalesce(rows_before, 0)) AS rank"
    )


def with_running_aggregates(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Replace each named column with its running ``sum`` or ``max`` per key, for groups of any size.

    As in ``rank_large_groups``, each range partition is processed independently and combined with the
    aggregate of the preceding partitions. Rows that tie on ``order_by`` get the same values.
    """
    partitioned = materialize(
        rows.repartitionByRange(*key, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_columns = [*key, "range_no"]
    agg_exprs = {
        name: F.expr(f"{function}({name})") for name, function in aggregations.items()
    }
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_aggs = partitioned.groupBy(group_columns).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    prefix_exprs = {
        f"carried_{name}": expr.over(preceding_window)
        for name, expr in agg_exprs.items()
    }
    prefix_aggs = (
        partition_aggs.withColumns(prefix_exprs)
        .select(*group_columns, *prefix_exprs)
        .dropna(how="all", subset=list(prefix_exprs))
    )

    running_window = Window.partitionBy(*group_columns).orderBy(*order_by)
    local_aggs = partitioned.withColumns(
        {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    )
    merge_templates = {
        "sum": "coalesce({0} + carried_{0}, {0}, carried_{0})",
        "max": "greatest({0}, carried_{0})",
    }
    merge_exprs = named_exprs(
        **{
            name: merge_templates[function].format(name)
            for name, function in aggregations.items()
        }
    )
    return (
        join_skewed(local_aggs, prefix_aggs, group_columns, "left", nulls_match=True)
        .withColumns(merge_exprs)
        .select(rows.columns)
    )
