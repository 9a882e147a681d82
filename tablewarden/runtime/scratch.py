"""Intermediate tables in the cluster's shared scratch folder.

Results reused by several steps are materialized there as Parquet. Unlike cached blocks, they
survive executor loss, and Spark gets accurate size statistics and can prune columns.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewarden.runtime.files import get_fs_and_path

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewarden-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = f"{get_scratch_root(spark).rstrip('/')}/tablewarden-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    cleanup_stack = _cleanup.get()
    if cleanup_stack is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders created by ``create_scratch_folder`` within this block.

    Jobs that commit their results to a dataset use it as a decorator, so that long-running
    sessions and streams don't accumulate intermediate tables.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, so that it is computed only once.

    Columns in ``partition_by`` come last in the result and support partition pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)
