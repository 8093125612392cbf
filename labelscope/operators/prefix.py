"""Running totals and row positions in a global order, without a single task.

A window ordered over a whole table (or over one large group) runs in one
task. Here the rows are first dealt into ranges of (group, order key), as many
as the session has shuffle partitions or as the caller asks for, and stored so
that the ranges stay as they are. A window runs within each range, one range to
a task; a group that goes on from one range to the next carries its total so
far, which is one row per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelscope.session import shared_dir

_RANGE = "_rt_range"
_GROUP = "_rt_group"


def _totals_in_given_ranges(
    df: DataFrame, order: Column, sums: Mapping[str, str], by: Sequence[str], range_col: str, upper: int
) -> DataFrame:
    """Running totals of rows that lie in the ranges of ``range_col``.

    Each range gets one more row before its others, with the totals of the earlier ranges.
    """
    ranged = df.withColumn(_RANGE, F.spark_partition_id()).checkpoint()
    place = [_RANGE, *by, range_col]
    carried = {out: f"_rt_carried_{out}" for out in sums}
    earlier = Window.partitionBy(*by).orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*place).agg(*[F.sum(src).alias(carried[out]) for out, src in sums.items()])
    starts = totals.select(*place, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in carried.values()])

    rows = ranged.withColumn("_rt_row", F.lit(True)).unionByName(starts.withColumn("_rt_row", F.lit(False)), allowMissingColumns=True)
    apart = rows.repartitionById(max(1, ranged.rdd.getNumPartitions()), _RANGE)
    within = Window.partitionBy(*place).orderBy("_rt_row", order).rowsBetween(Window.unboundedPreceding, upper)
    return apart.select(
        "_rt_row", *df.columns, *[F.sum(F.coalesce(carried[out], src)).over(within).alias(out) for out, src in sums.items()]
    ).filter("_rt_row").drop("_rt_row")


def running_totals(
    df: DataFrame,
    order_col: str,
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    descending: bool = False,
    inclusive: bool = False,
    ranges: int | None = None,
    range_col: str | None = None,
) -> DataFrame:
    """Add, per row, totals of other rows of its group that come before it.

    ``df`` must hold at most one row per (``by``, ``order_col``); aggregate
    first. For each output name ``out -> src`` in ``sums`` the row gets the
    sum of ``src`` over rows of the same ``by`` group whose ``order_col`` is
    strictly before its own (or up to and including it when ``inclusive``),
    in ascending order or descending when ``descending``. Totals are 0 when
    nothing comes before.

    ``ranges`` is the number of ranges, for tables whose tasks would grow too
    large with the session's number of shuffle partitions.

    ``range_col`` is for rows that already lie in ranges. It numbers the ranges
    of each group in the order in which they are added up, and a range must not
    be spread over several tasks. Finding bounds, which reads ``df`` once more,
    and dealing out the rows are then left out.

    ``df`` is computed when this is called and stored in the checkpoint folder,
    since a range computed anew could have other bounds.
    """
    by = list(by)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    group = F.struct(F.lit(0).alias("_"), *by)
    upper = Window.currentRow if inclusive else -1
    shared_dir(df.sparkSession)
    if range_col:
        return _totals_in_given_ranges(df, order, sums, by, range_col, upper)
    dealt = df.repartitionByRange(ranges, *by, order) if ranges else df.repartitionByRange(*by, order)
    ranged = dealt.withColumn(_RANGE, F.spark_partition_id()).checkpoint()
    # By hash, several ranges could meet in one task.
    apart = ranged.repartitionById(max(1, ranged.rdd.getNumPartitions()), _RANGE)

    within = Window.partitionBy(_RANGE, *by).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    local = apart.select(
        "*", *[F.coalesce(F.sum(src).over(within), F.lit(0)).alias(f"_rt_local_{out}") for out, src in sums.items()]
    )

    # Only the first group of a range can have begun in an earlier one, so at
    # most one row per range is broadcast.
    totals = ranged.groupBy(_RANGE, *by).agg(*[F.sum(src).alias(f"_rt_sum_{out}") for out, src in sums.items()])
    earlier = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        _RANGE,
        group.alias(_GROUP),
        F.count(F.lit(1)).over(earlier).alias("_rt_ranges"),
        *[F.coalesce(F.sum(f"_rt_sum_{out}").over(earlier), F.lit(0)).alias(f"_rt_carried_{out}") for out in sums],
    ).filter("_rt_ranges > 0")
    goes_on = group.eqNullSafe(F.col(_GROUP))
    return local.join(F.broadcast(carried), _RANGE, "left").select(
        *df.columns,
        *[
            (F.when(goes_on, F.col(f"_rt_carried_{out}")).otherwise(F.lit(0)) + F.col(f"_rt_local_{out}")).alias(out)
            for out in sums
        ],
    )


def with_row_index(df: DataFrame, order_col: str, by: Sequence[str] = (), name: str = "idx") -> DataFrame:
    """Gap-free 0-based position of each row by ``order_col`` within ``by``.

    ``order_col`` must be unique within each group. The position is the
    number of rows of the group with a smaller key.
    """
    one = "_rt_one"
    return running_totals(df.withColumn(one, F.lit(1).cast("long")), order_col, {name: one}, by=by).drop(one)
