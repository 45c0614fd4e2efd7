"""Gold marts, each defined by one Spark SQL file over the silver tables.

``<mart>.sql`` contains a single query and can reference each silver table as ``silver_<table>``. To reuse an
intermediate result, put its query in ``staging/<mart>.sql``; it is materialized once and exposed as the
``staged`` view.
"""

import re
import threading
from collections.abc import Collection, Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changemill.lake import Lake
from changemill.logs import log_event
from changemill.session import run_in_parallel
from changemill.sources.published import publish_folders
from changemill.sources.scratch import materialize

SHOP_MARTS_DIR = Path(__file__).with_name("marts")

# Temp views are shared across the session. They are resolved during analysis, so execution needs no lock.
_TEMP_VIEW_LOCK = threading.Lock()


class MissingSilverTable(LookupError):
    """Raised when a mart references a silver table that does not exist."""


def build_marts(
    lake: Lake,
    silver: Mapping[str, DataFrame] | None = None,
    definitions: Path = SHOP_MARTS_DIR,
    only: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each mart's gold directory, and return the stored marts in name order.

    Reads the lake's silver tables unless ``silver`` provides others, keyed by table name. Nothing is written if
    any mart is missing an input table.
    """
    silver = lake.read_silver() if silver is None else silver
    views = {f"silver_{name}": df for name, df in silver.items()}
    files = [
        file
        for file in sorted(definitions.glob("*.sql"))
        if only is None or file.stem in only
    ]
    if not files:
        raise FileNotFoundError(f"no mart definitions in {definitions}")
    missing_views = [
        f"silver_{spec.name}" for spec in lake.tables if spec.name not in silver
    ]
    for file in files:
        _check_inputs(file, missing_views)
    marts = run_in_parallel(
        lake.spark, [partial(_build_mart, lake, file, views) for file in files]
    )
    return {file.stem: mart for file, mart in zip(files, marts)}


def write_mart(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a mart's gold directory and read it back. If the write fails, the previous mart is preserved."""
    publish_folders(lake.spark, lake.marts, {name: df.write.parquet})
    log_event("mart_stored", mart=name, path=lake.gold(name))
    return lake.spark.read.schema(df.schema).parquet(lake.gold(name))


def get_row_counts(lake: Lake, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each stored mart or table."""
    return dict(
        zip(
            tables,
            run_in_parallel(lake.spark, [table.count for table in tables.values()]),
        )
    )


def _staging_path(file: Path) -> Path:
    return file.parent / "staging" / file.name


def _check_inputs(file: Path, missing_views: Collection[str]) -> None:
    sql = "\n".join(
        path.read_text("utf-8") for path in (file, _staging_path(file)) if path.exists()
    )
    tokens = set(re.findall(r"\w+", re.sub(r"--.*", "", sql).lower()))
    if missing_inputs := [view for view in missing_views if view.lower() in tokens]:
        raise MissingSilverTable(
            f"mart {file.stem} needs {', '.join(missing_inputs)}: rebuild silver or start its stream"
        )


def _build_mart(lake: Lake, file: Path, views: Mapping[str, DataFrame]) -> DataFrame:
    if _staging_path(file).exists():
        views = {
            **views,
            "staged": materialize(
                _run_sql_file(lake.spark, _staging_path(file), views), file.stem
            ),
        }
    return write_mart(lake, file.stem, _run_sql_file(lake.spark, file, views))


def _run_sql_file(
    spark: SparkSession, file: Path, views: Mapping[str, DataFrame]
) -> DataFrame:
    with _TEMP_VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(file.read_text("utf-8"))
