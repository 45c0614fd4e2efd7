"""Landing folders: text files with one change envelope per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemill.settings import StreamSettings
from changemill.sources.files import HadoopFolder


def write_landing(records_df: DataFrame, path: str) -> None:
    """Append each non-null ``msg_value`` to a landing folder as one line, replacing line breaks with spaces."""
    line = F.col("msg_value")
    for line_break in "\n\r":
        line = F.replace(line, F.lit(line_break), F.lit(" "))
    records_df.filter("msg_value IS NOT NULL").select(line).write.mode("append").text(
        path
    )


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines in a landing folder into a ``msg_value`` column."""
    if not HadoopFolder(spark, path).exists():
        raise FileNotFoundError(f"there is no landing folder at {path}")
    return spark.read.text(path).toDF("msg_value")


def stream_landing(
    spark: SparkSession, path: str, settings: StreamSettings
) -> DataFrame:
    """Stream the lines in a landing folder into a ``msg_value`` column as files arrive."""
    return (
        spark.readStream.option("maxFilesPerTrigger", settings.max_files_per_trigger)
        .text(path)
        .toDF("msg_value")
    )
