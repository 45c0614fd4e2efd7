"""Loading and maintaining the bronze log."""

from collections.abc import Sequence
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import all_not_null, is_delete, commit_position
from changemill.functions.dates import midnight_ms
from changemill.functions.text import tidy
from changemill.lake import Lake
from changemill.operators.changes import (
    get_change_keys,
    is_from_tables,
    get_keyed_changes,
)
from changemill.operators.envelope import KAFKA_POSITION_COLUMNS, dead_letters, decode
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.payload import with_parsed_json
from changemill.operators.quality import is_valid_by_table
from changemill.operators.state import get_latest_per_key
from changemill.plans.rebuild import rebuild_silver
from changemill.sources.bronze import BRONZE_FIELDS, BronzeLog
from changemill.sources.files import HadoopFolder
from changemill.sources.landing import read_landing
from changemill.sources.published import publish_folders
from changemill.spec import POSITION_COLUMNS, TableSpec, to_ddl, get_common_keys


def load_landing(lake: Lake) -> None:
    """Overwrite bronze with the decoded records from the landing directory."""
    lake.bronze.overwrite(decode(read_landing(lake.spark, lake.landing)))


def write_dead_letters(lake: Lake, records: DataFrame) -> DataFrame:
    """Overwrite the lake's dead letters with those in ``records``, partitioned by reason, and return them."""
    rejected = dead_letters(records, lake.tables)
    publish_folders(
        lake.spark,
        lake.root,
        {basename(lake.dead_letters): rejected.write.partitionBy("reason").parquet},
    )
    return (
        lake.spark.read.schema(rejected.schema)
        .parquet(lake.dead_letters)
        .select(*rejected.columns)
    )


def compact_history(
    bronze: DataFrame, specs: Sequence[TableSpec], cutoff_date: date
) -> DataFrame:
    """Return the bronze rows required for a rebuild, plus every effective change from ``cutoff_date`` onward.

    History tables retain all older changes. Current-state tables retain only the latest older change per key,
    even if it is a delete: the tombstone prevents a late-arriving change from resurrecting the row.
    """
    skip_compaction = (F.col("ts_ms") >= midnight_ms(cutoff_date)) | is_from_tables(
        [spec for spec in specs if spec.tracked]
    )
    changes = (
        get_keyed_changes(
            bronze,
            [spec.only_checked() for spec in specs],
            keep=[F.struct(*BRONZE_FIELDS).alias("record")],
        )
        .filter(is_valid_by_table(specs))
        .select(
            "source_table",
            *get_common_keys(specs),
            F.when(skip_compaction, commit_position()).alias("at"),
            "record",
        )
    )
    order_cols = [
        f"record.{name}" for name in (*POSITION_COLUMNS, *KAFKA_POSITION_COLUMNS)
    ]
    return get_latest_per_key(changes, changes.columns[:-1], order_cols).select(
        "record.*"
    )


def erase_deleted_records(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Return bronze with the data of a table's deleted rows removed, for right-to-be-forgotten requests.

    If a key's latest change is a delete, only a key-only tombstone is retained, so a late-arriving change cannot
    resurrect the row. A record is in scope if its normalized table name or topic matches, or if it has neither. Any
    in-scope row image without a valid key is set to null, because a corrupt payload could hold anyone's data.
    """
    latest_changes = get_latest_per_key(get_change_keys(bronze, [spec]), spec.keys)
    deleted_keys = latest_changes.filter(is_delete()).select(
        F.struct(*spec.keys).alias("_key"), commit_position().alias("_gone_at")
    )

    table_names = F.array_compact(
        F.array(tidy("source_table"), tidy(F.substring_index("topic", ".", -1)))
    )
    is_in_scope = F.array_contains(table_names, spec.name.lower()) | (
        F.size(F.array_remove(table_names, "")) == 0
    )
    candidates = bronze.filter(is_in_scope)
    image_keys = {}
    for side in ("before", "after"):
        candidates = with_parsed_json(
            candidates,
            f"_{side}",
            f"{side}_json",
            f"struct<{to_ddl(spec.only_keys().fields)}>",
        )
        key_cols = [f"_{side}.{name}" for name in spec.keys]
        image_keys[side] = F.when(all_not_null(key_cols), F.struct(*key_cols))
    key = F.coalesce(
        F.when(~is_delete(), image_keys["after"]),
        image_keys["before"],
        image_keys["after"],
    )

    is_live = F.isnull("_gone_at")
    images = {
        f"{side}_json": F.when(
            is_live & (image_keys[side] == F.col("_key")), F.col(f"{side}_json")
        )
        for side in image_keys
    }
    redacted = (
        lookup_join(candidates.withColumn("_key", key), deleted_keys, ["_key"])
        .filter(
            is_live
            | (
                is_from_tables([spec])
                & is_delete()
                & (commit_position() == F.col("_gone_at"))
            )
        )
        .withColumns(
            images
            | {"before_json": images["before_json"].when(~is_live, F.to_json("_key"))}
        )
    )
    return union_by_name([bronze.filter(~is_in_scope), redacted]).select(*BRONZE_FIELDS)


def write_erased_lake(bronze: DataFrame, spec: TableSpec, target: Lake) -> None:
    """Build a new lake from ``erase_deleted_records``, propagating the erasure to silver, history and quarantine."""
    write_bronze_copy(erase_deleted_records(bronze, spec), target.bronze.path)
    rebuild_silver(target)


def write_bronze_copy(df: DataFrame, path: str) -> BronzeLog:
    """Write bronze rows, e.g. after compaction or erasure, to a new log. The original is left unchanged."""
    if HadoopFolder(df.sparkSession, path).exists():
        raise FileExistsError(f"the copy needs a new folder, but {path} exists")
    new_log = BronzeLog(df.sparkSession, path)
    new_log.append(df)
    return new_log
