"""Session helpers: where a job may write, and settings every job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables, staging and checkpoints under.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Where the session has
    none (local runs, tests), a fresh local folder is taken and set as the checkpoint folder,
    so lineage cuts with ``DataFrame.checkpoint()`` land beside the job's own files.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            # Executors and the driver see different local folders.
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="lakeload-")
        spark.conf.set(_CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Folders that this process named and therefore may remove; nothing else ever is.
_own_folders: set[str] = set()


def own_folder(path: str) -> str:
    """Note a folder with a new, unique name as made by this run."""
    _own_folders.add(path)
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return own_folder(f"{shared_root(spark)}/{label}/{uuid.uuid4().hex}")


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this run made. One that an earlier run made stays, and the answer is false."""
    if path not in _own_folders:
        return False
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _own_folders.discard(path)
    return True


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table ``<name>.parquet`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name))
