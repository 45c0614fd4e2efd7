"""Read topic records from Kafka or from a Parquet archive."""

from pyspark.sql import DataFrame, SparkSession

from changemill.operators.envelope import RECORD_FIELDS
from changemill.settings import StreamSettings
from changemill.sources.parquet import stream_parquet
from changemill.spec import to_ddl

TOPIC_RECORD_FIELDS = {"msg_key": "string", "msg_value": "string", **RECORD_FIELDS}


def build_kafka_options(settings: StreamSettings) -> dict[str, str]:
    """Build the Kafka source options. Expired records don't fail the query; the offset gap report shows what was missed."""
    return {
        "kafka.bootstrap.servers": settings.kafka_bootstrap,
        "subscribePattern": settings.topic_pattern,
        "startingOffsets": settings.starting_offsets,
        "maxOffsetsPerTrigger": str(settings.max_offsets_per_trigger),
        "failOnDataLoss": "false",
    }


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Select and rename Spark's Kafka source columns to the topic record column names."""
    return kafka_df.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS kafka_ts",
    )


def stream_kafka(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Stream records from all topics that match the configured pattern. Requires Spark's Kafka connector."""
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**build_kafka_options(settings)).load()
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read topic records from a Parquet archive."""
    return spark.read.schema(to_ddl(TOPIC_RECORD_FIELDS)).parquet(path)


def stream_archive(
    spark: SparkSession, path: str, settings: StreamSettings
) -> DataFrame:
    """Stream topic records from a Parquet archive as files arrive."""
    return stream_parquet(spark, to_ddl(TOPIC_RECORD_FIELDS), path, settings)
