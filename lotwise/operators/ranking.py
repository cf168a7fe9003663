"""Ranks over a total order without funnelling rows into one task.

``global_rank`` sorts with range partitioning, pins the sorted partitions with
a reliable checkpoint, counts rows per partition (one small row each) and
adds each partition's offset to the row's position inside it.  The position
comes from ``monotonically_increasing_id``, whose upper bits are the
partition index, so no second shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.sources.sinks import ensure_checkpoint_dir


def global_rank(df: DataFrame, order_cols: list, rank_col: str = "rank",
                running_sum: str | None = None, running_col: str = "running_sum") -> DataFrame:
    """``df`` with a 1-based ``rank_col`` following ``order_cols`` (which must be total).

    With ``running_sum``, also the sum of that column over this row and all
    rows before it: each range partition sums its own rows in order (one
    balanced task per partition) and adds the totals of the partitions before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part_aggs = [F.count("*").alias("_n")]
    if running_sum:
        part_aggs.append(F.coalesce(F.sum(running_sum), F.lit(0.0)).alias("_s"))
    sizes = tagged.groupBy("_pid").agg(*part_aggs)
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")]
    if running_sum:
        offset_cols.append(F.sum("_s").over(before).alias("_soff"))
    offsets = sizes.select("_pid", *offset_cols)
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = (tagged.join(F.broadcast(offsets), "_pid")
           .withColumn(rank_col, F.col("_off") + pos + 1))
    if running_sum:
        within = (Window.partitionBy("_pid").orderBy("_mid")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(running_col, F.sum(running_sum).over(within)
                             + F.coalesce(F.col("_soff"), F.lit(0.0))).drop("_soff")
    return out.drop("_pid", "_mid", "_off")


def top_k(df: DataFrame, order_cols: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, ranked 1..k (a bounded top-k)."""
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
