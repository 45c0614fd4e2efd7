"""Scratch space on storage that is shared by all executors and survives executor loss.

Each application creates its own folder under ``spark.checkpoint.dir``, which is deleted on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changemill.session import is_local
from changemill.sources.files import HadoopFolder

_APP_SCRATCH_DIR = f"changemill-{uuid.uuid4().hex}"
_SCRATCH_ROOT_LOCK = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory."""
    root = _resolve_scratch_root(spark)
    root.create_until_exit(_APP_SCRATCH_DIR)
    return f"{root.path}/{_APP_SCRATCH_DIR}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, to truncate its lineage or avoid recomputing a shared step."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def temporarily(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files when the block exits, so a stream frees the space after each batch."""
    parent_dir, _, name = new_scratch_path(df.sparkSession, prefix).rpartition("/")
    try:
        yield _write_and_read(df, f"{parent_dir}/{name}")
    finally:
        HadoopFolder(df.sparkSession, parent_dir).discard(name)


class IterationMaterializer:
    """Materializes the steps of an iterative computation in which each step depends only on the previous one."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = HadoopFolder(spark, new_scratch_path(spark, prefix))
        self._steps = 0

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next step, then delete the previous step's files."""
        materialized_df = _write_and_read(
            df, f"{self._folder.path}/step-{self._steps + 1}"
        )
        self._folder.discard(f"step-{self._steps}")
        self._steps += 1
        return materialized_df


def release_scratch(spark: SparkSession) -> None:
    """Delete the application's scratch directory before exit. This invalidates any DataFrames that read from it."""
    _resolve_scratch_root(spark).discard(_APP_SCRATCH_DIR)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_scratch_root(spark: SparkSession) -> HadoopFolder:
    sc = spark.sparkContext
    with _SCRATCH_ROOT_LOCK:
        if (
            root := spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir()
        ):
            return HadoopFolder(spark, root)
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changemill-"))
        return HadoopFolder(spark, sc.getCheckpointDir())
