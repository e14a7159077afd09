"""Keyed latest-version tables maintained batch by batch.

A table is stored as Parquet bucketed on its key and holds versions. A batch is
appended, so it costs a write of its own rows only; readers take the greatest
ordering value per key, which the buckets allow without a shuffle. Replaying a
batch, or merging batches in another order, therefore gives the same table.
Compaction writes the current versions to a folder of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.current import latest_per_key
from revlens.session import stored_paths

def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def default_buckets(spark: SparkSession) -> int:
    """Bucket count of keyed tables: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def merge_latest(batch: DataFrame, name: str, path: str, keys: list[str], order: str, buckets: int | None = None,
                 before: Callable[[DataFrame], None] | None = None) -> None:
    """Adds the rows of ``batch`` that are newer than the stored version of their key.

    Of the stored rows only the key and ``order`` are read. ``buckets``, else the
    session's shuffle partitions, counts when the table is first written.
    ``before`` gets the newer rows before they are added, each with the whole version that
    it replaces as ``old``. They are kept on disk meanwhile, so batch and table are read once for both.
    """
    spark = batch.sparkSession
    buckets = ensure_version_table(spark, name, path, batch.schema, keys, buckets or default_buckets(spark))
    if before is None:
        held = spark.table(latest_generation(spark, name, path)[0]).groupBy(*keys).agg(F.max(order).alias("_held"))
        newer = (latest_per_key(batch, keys, order).join(held, keys, "left")
                 .where(F.col("_held").isNull() | (F.col(order) > F.col("_held"))).select(*batch.columns))
        append_versions(newer, name, path, keys, buckets)
        return
    stored = current_versions(spark, name, path, keys, order)
    held = stored.select(*keys, F.col(order).alias("_held"), F.struct(*stored.columns).alias("old"))
    newer = (latest_per_key(batch, keys, order).join(held, keys, "left")
             .where(F.col("_held").isNull() | (F.col(order) > F.col("_held"))).persist(StorageLevel.DISK_ONLY))
    before(newer.drop("_held"))
    append_versions(newer.select(*batch.columns), name, path, keys, buckets)
    newer.unpersist()


def stored_buckets(spark: SparkSession, path: str) -> int | None:
    """Bucket count recorded beside a keyed table, if the table exists."""
    meta = read_or_none(spark, path + "_buckets")
    return None if meta is None else meta.agg(F.min("buckets")).first()[0]


def record_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    if stored_buckets(spark, path) is None:
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("append").parquet(path + "_buckets")


def latest_generation(spark: SparkSession, name: str, path: str) -> tuple[str, str]:
    """Catalog name and folder of a version table's last complete generation.

    Each compaction writes a generation of its own, which counts once its
    write has committed; one that was stopped is never read.
    """
    done = stored_paths(spark, f"{path}/g*/_SUCCESS")
    folder = done[-1].rsplit("/", 2)[1] if done else "g0000"
    return f"{name}_{folder}", f"{path}/{folder}"


def next_generation(folder: str) -> str:
    """Name for the generation that follows the one in ``folder``."""
    return f"g{int(folder.rsplit('/g', 1)[1][:4]) + 1:04d}_{uuid.uuid4().hex[:8]}"


def ensure_version_table(spark: SparkSession, name: str, path: str, schema, keys: list[str],
                         buckets: int) -> int:
    """Declares the last generation of a version table if the catalog lacks it; returns its bucket count.

    The bucket count is recorded beside the files when they are first
    written, so a later session reads them with the same buckets.
    """
    n = stored_buckets(spark, path) or buckets
    record_buckets(spark, path, n)
    name, path = latest_generation(spark, name, path)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        keys_sql = ", ".join(f"`{k}`" for k in keys)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet CLUSTERED BY ({keys_sql}) "
                  f"INTO {n} BUCKETS LOCATION '{path}'")
    return n


def append_versions(batch: DataFrame, name: str, path: str, keys: list[str], buckets: int) -> None:
    """Appends a batch of versions to catalog table ``name``, bucketed on ``keys``.

    Merge-on-read: a batch costs a write of its own rows only. Rows are
    hash-partitioned into the buckets first, so each task writes one bucket
    file. Replaying a batch only adds identical copies, which the current
    view drops.
    """
    spark = batch.sparkSession
    n = ensure_version_table(spark, name, path, batch.schema, keys, buckets)
    batch.repartition(n, *keys).write.insertInto(latest_generation(spark, name, path)[0])


def current_versions(spark: SparkSession, name: str, path: str, keys: list[str], order: str) -> DataFrame:
    """The latest version per key of a bucketed version table; the bucketed scan needs no shuffle."""
    name, _ = latest_generation(spark, name, path)
    spark.catalog.refreshTable(name)
    return latest_per_key(spark.table(name), keys, order)


def compact(spark: SparkSession, name: str, path: str, keys: list[str], order: str, buckets: int,
            schema, spare: float = 0.0) -> DataFrame:
    """Reduces a version table to its current versions, if it holds others, and returns those.

    They are written to a new folder, and the table moves there only when that
    write has committed; a stop before leaves the table as it was. Replaced
    versions may stay while they are at most ``spare`` times the current ones,
    so that a small batch doesn't rewrite a large table. A table without any is
    returned as it is. One pass over the keys counts both.
    """
    n = ensure_version_table(spark, name, path, schema, keys, buckets)
    latest = current_versions(spark, name, path, keys, order)
    table, folder = latest_generation(spark, name, path)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    current, held = spark.table(table).select(place.alias("place")).agg(F.count_if(F.col("place") == 1), F.count("*")).first()
    if current * (1 + spare) < held:
        new = next_generation(folder)
        (latest.repartition(n, *keys).write.format("parquet").option("path", f"{path}/{new}")
         .bucketBy(n, *keys).saveAsTable(f"{name}_{new}"))
        return spark.table(f"{name}_{new}")
    return latest if current < held else spark.table(table)
