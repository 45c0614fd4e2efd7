"""Overwrite unversioned folders, such as marts and exports, without exposing partial writes."""

import time
import uuid
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from changemill.session import run_in_parallel
from changemill.sources.files import HadoopFolder

_REPLACED_DIR = "_replaced"


def publish_folders(
    spark: SparkSession, parent_dir: str, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Replace each named folder with its writer's output. All output is staged first, so a failed write changes nothing.

    Previous contents are moved to a backup folder rather than deleted; see ``list_expired_folders``.
    """
    folder = HadoopFolder(spark, parent_dir)
    run_id = uuid.uuid4().hex
    staging_dir = f"_writing-{run_id}"
    try:
        run_in_parallel(
            spark,
            [
                partial(write, f"{folder.path}/{staging_dir}/{name}")
                for name, write in writers.items()
            ],
        )
        for name in writers:
            _swap_folder(
                folder,
                name,
                f"{staging_dir}/{name}",
                f"{_REPLACED_DIR}/{name}-{run_id}-{int(time.time())}",
            )
    finally:
        folder.discard(staging_dir)


def list_expired_folders(
    spark: SparkSession, parent_dir: str, retention: timedelta
) -> list[str]:
    """List backup folders older than the retention period, for the storage cleanup job."""
    backup_paths = HadoopFolder(spark, parent_dir).matches(f"{_REPLACED_DIR}/*")
    cutoff_s = time.time() - retention.total_seconds()
    return [path for path in backup_paths if int(path.rpartition("-")[2]) <= cutoff_s]


def _swap_folder(
    folder: HadoopFolder, name: str, staging_dir: str, backup_dir: str
) -> None:
    if folder.exists(name):
        folder.create(_REPLACED_DIR)
        folder.move_in(f"{folder.path}/{name}", backup_dir)
    try:
        folder.move_in(f"{folder.path}/{staging_dir}", name)
    finally:
        if folder.exists(backup_dir) and not folder.exists(name):
            folder.rename(backup_dir, name)
