"""Session helpers: where the library keeps models, tables and stream state.

Everything the jobs store goes below one shared folder, the one the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Shared folder for everything the library stores.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a fresh private folder, which also becomes its checkpoint
    directory; a cluster session without it is an error, since a folder on the
    driver's disk is invisible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="revlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return _LOCAL_ROOTS[key]


# Version of the stored layout; artefacts of an older layout are never read.
LAYOUT = "v8"


def dataset_key(tables_dir: str) -> str:
    """Short stable name for an input folder, so stored artefacts of different inputs never mix.

    It depends on the folder's full address alone: new deliveries in a folder
    find the tables, models and stream state made from the earlier ones.
    """
    address = re.sub("^file:/+", "/", tables_dir)
    if ":/" not in address:
        address = os.path.abspath(address)
    return hashlib.sha1(address.rstrip("/").encode("utf-8")).hexdigest()[:12]


def stored_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern on any storage Spark reads, sorted."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def workspace(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Path below the storage root for artefacts derived from ``tables_dir``."""
    return "/".join([storage_root(spark), "revlens", LAYOUT, dataset_key(tables_dir), *parts])


def table_name(tables_dir: str, name: str) -> str:
    """Catalog name of a stored table derived from ``tables_dir``."""
    return f"revlens_{name}_{dataset_key(tables_dir)}"
