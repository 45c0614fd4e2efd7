"""Parquet writer options and a streaming reader for log tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changemill.settings import StreamSettings

# Writer options for tables with JSON string columns. Parsing is expensive, so use small row groups to split a file
# across tasks. The values rarely repeat, so dictionary encoding would only add overhead.
JSON_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in ("msg_value", "before_json", "after_json")
    },
}


def stream_parquet(
    spark: SparkSession, schema: StructType | str, path: str, settings: StreamSettings
) -> DataFrame:
    """Stream rows from a Parquet folder as files arrive."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", settings.max_files_per_trigger)
        .parquet(path)
    )
