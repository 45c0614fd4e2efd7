"""Silver exports for tools that cannot read the lake's native table format."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from changemill.lake import Lake
from changemill.logs import log_event
from changemill.sources.published import publish_folders


def export_silver(
    lake: Lake, silver: Mapping[str, DataFrame] | None = None
) -> dict[str, str]:
    """Export a consistent silver snapshot as one plain Parquet directory per table, and return the paths by table.

    Exports contain only the declared fields of the live rows, or of all versions for history tables. Empty or
    never-written tables are exported with their schema. Pass ``silver`` to export other tables, keyed by name.
    """
    silver = lake.read_silver(missing_as_empty=True) if silver is None else silver
    publish_folders(
        lake.spark,
        lake.exports,
        {name: df.write.parquet for name, df in silver.items()},
    )
    log_event("silver_exported", path=lake.exports, tables=list(silver))
    return {name: f"{lake.exports}/{name}" for name in silver}
