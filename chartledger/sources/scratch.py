"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession

from chartledger.functions.columns import aliased_exprs
from chartledger.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Paths registered for cleanup by ``new_scratch_folder`` in this process.
_scratch_folders: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="chartledger-")
    if (
        not current_checkpoint_dir
        or urlparse(folder).path not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a ``new_folder_path`` for the current job's temporary data and register it for cleanup."""
    _scratch_folders.append(folder := new_folder_path(spark, prefix))
    return folder


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Return a ``reliable_checkpoint`` of the DataFrame and the aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed = reliable_checkpoint(
        rows.observe(observation, *aliased_exprs(**aggregates))
    )
    return checkpointed, observation.get


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write to Parquet and read back. Prefer this to a checkpoint for large data or to allow column pruning."""
    folder = new_scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Wrap a whole job and delete the scratch folders it created on exit.

    DataFrames built inside the block must be consumed inside it, and no other job may run concurrently in this process.
    """
    initial_count = len(_scratch_folders)
    try:
        yield
    finally:
        while len(_scratch_folders) > initial_count:
            Folder(spark, _scratch_folders.pop()).remove()
