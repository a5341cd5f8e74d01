"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import re
import secrets
import tempfile
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_PROCESS_FOLDER_NAME = f"drawlake-{secrets.token_hex(8)}"
_process_folders: set[str] = set()
_folder_counter = count(1)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="drawlake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside this process's own scratch folder."""
    process_folder = f"{get_shared_folder(spark)}/{_PROCESS_FOLDER_NAME}"
    _process_folders.add(process_folder)
    return f"{process_folder}/{prefix}-{next(_folder_counter)}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames that still read from them become unusable."""
    while _process_folders:
        folder = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            _process_folders.pop()
        )
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, computing it once and truncating its lineage.

    Downstream plans get accurate size statistics and can prune columns.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
