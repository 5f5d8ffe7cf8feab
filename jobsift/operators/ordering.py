"""Consecutive numbering of a whole table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import cut_lineage


def global_index(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order`` (a unique order).

    The table is range-partitioned on ``order``; each partition numbers its
    own rows, and a table of one row per partition (its row count) gives the
    offsets.  Only that small table is ordered globally, so no task ever
    holds more than its own range.  The ranges come from a sample, so the
    partitioned table is written once and both numbers are taken from it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
