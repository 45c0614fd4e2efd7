"""Small tables of per-run or per-batch statistics and metrics."""

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from changemill.sources.files import HadoopFolder
from changemill.sources.schemas import create_empty_df
from changemill.spec import to_ddl

REBUILD_STATS_FIELDS = {
    "run_id": "bigint",
    "started": "string",
    "source_table": "string",
    "events": "bigint",
    "quarantined": "bigint",
    "silver_rows": "bigint",
    "elapsed_s": "double",
}

STREAM_PROGRESS_FIELDS = {
    "query_id": "string",
    "query_name": "string",
    "logged_at": "timestamp",
    "log_event": "string",
    "batch_id": "bigint",
    "input_rows": "bigint",
    "input_rows_per_sec": "double",
    "processed_rows_per_sec": "double",
    "trigger_ms": "bigint",
    "add_batch_ms": "bigint",
    "error_text": "string",
}

ROUTE_SUMMARY_FIELDS = {
    "run_id": "bigint",
    "bronze_rows": "bigint",
    "silver": "map<string, struct<events bigint, quarantined bigint, silver_rows bigint, elapsed_s double>>",
    "gold_rows": "map<string, bigint>",
    "seconds": "map<string, double>",
    "events_per_second": "double",
}


class JsonLinesFolder:
    """A folder of JSON Lines files. Appending does not trigger a Spark job, and any tool can read the files."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.fields = fields
        self._folder = HadoopFolder(spark, path)

    def add(self, records: Iterable[Mapping[str, object]]) -> None:
        """Append records atomically: the file is hidden from readers until it is complete."""
        file_name = f"{uuid.uuid4().hex}.json"
        self._folder.write_text(
            f"_{file_name}", "".join(json.dumps(record) + "\n" for record in records)
        )
        if not self._folder.rename(f"_{file_name}", file_name):
            raise OSError(f"could not publish {self._folder.path}/{file_name}")

    def read(self) -> DataFrame:
        """Read all records using the declared schema."""
        if not self._folder.exists():
            return create_empty_df(self.spark, self.fields)
        return self.spark.read.schema(to_ddl(self.fields)).json(self._folder.path)
