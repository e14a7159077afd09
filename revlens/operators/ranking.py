"""Positions in a global order, found without bringing the rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import storage_root


def with_positions(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Adds each row's position in ``order``, from 0.

    Rows are dealt to tasks by ranges of the order and sorted there; a row's position is
    its place in its range after all rows of the ranges before. The ranges, which Spark
    finds by sampling, are kept in a checkpoint, so that positions and sizes agree.
    """
    spark = df.sparkSession
    storage_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the place are the number of the partition, the lower 33 count its rows.
    part = F.shiftright("_place", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row for each range
    starts = sizes.select("_part", before.alias("_start"))
    own = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + own).drop(
        "_part", "_place", "_start")
