"""Distributed global rank.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned on the sort key and sorted
inside each partition; each row's index within its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, row index in
the lower bits).  The only global information needed is how many rows each
partition holds: a table with one row per partition, whose size is bounded by
the partition count rather than the data, so broadcasting it is safe.

The sorted rows are checkpointed (reliably, to ``spark.checkpoint.dir``) so
the partition counts and the final rows come from the same materialised data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coordmill.session import checkpoint_dir, materialize


def global_rank(df: DataFrame, order: Column, out: str = "pos",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ascending ``order``.

    ``order`` should be unique per row (ties get distinct, arbitrary ranks).
    Returns rows sorted by ``order`` across partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.withColumn("_rank_key", order)
              .repartitionByRange(n, "_rank_key")
              .sortWithinPartitions("_rank_key")
              .withColumn("_rank_part", F.spark_partition_id())
              .withColumn("_rank_row", F.monotonically_increasing_id()))
    ranked = materialize(ranked)
    per_part = ranked.groupBy("_rank_part").agg(
        F.count(F.lit(1)).alias("_rank_n"), F.min("_rank_row").alias("_rank_first"))
    # One row per partition: bounded by the partition count, so one task and a
    # broadcast are fine here.
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.withColumn(
        "_rank_start", F.coalesce(F.sum("_rank_n").over(before), F.lit(0))
    ).select("_rank_part", "_rank_start", "_rank_first")
    result = ranked.join(F.broadcast(starts), "_rank_part").withColumn(
        out, (F.col("_rank_start") + F.col("_rank_row") - F.col("_rank_first") + 1).cast("long"))
    return result.drop("_rank_key", "_rank_part", "_rank_row", "_rank_start", "_rank_first")
