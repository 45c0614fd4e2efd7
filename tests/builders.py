"""Builders for small test inputs. All generated names, addresses and malformed values are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changemill import TableSpec
from changemill.shop import ORDER_STATUSES
from changemill.sources.bronze import BRONZE_FIELDS
from changemill.sources.datasets import DATASETS
from changemill.spec import to_ddl

START_MS = 1_756_684_800_000

CITIES = TableSpec(
    "cities", {"id": "bigint", "city": "string", "note": "string"}, tracked=("city",)
)


def ms_to_datetime(ms: int | None) -> datetime | None:
    """Convert epoch milliseconds to a UTC datetime."""
    return (
        None
        if ms is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)
    )


def make_arrow_table(
    fields: Mapping[str, str] | str, rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table with the given schema from tuples in column order or dicts (missing fields are null)."""
    schema = to_arrow_schema(
        StructType.fromDDL(fields if isinstance(fields, str) else to_ddl(fields))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, fields: Mapping[str, str] | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from the same inputs as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(fields, rows))


def make_customer(id: int | None, **fields) -> dict:
    return {
        "id": id,
        "name": "Kim",
        "email": "kim@example.org",
        "city": "Oslo",
        "tier": "gold",
        **fields,
    }


def product(id: int | None, **fields) -> dict:
    return {"id": id, "name": "Lamp", "category": "home", "price": 10.0, **fields}


def order(id: int | None, **fields) -> dict:
    defaults = {
        "customer_id": 1,
        "status": "placed",
        "total_amount": 10.0,
        "created_at": "2025-09-01T10:00:00Z",
    }
    return {"id": id, **defaults, **fields}


def item(id: int | None, **fields) -> dict:
    return {
        "id": id,
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": 10.0,
        **fields,
    }


def make_change(op: str, offset_ms: int, image: dict) -> dict:
    """Build a typed change event ``offset_ms`` after ``START_MS``, using the offset as its LSN."""
    return {"op": op, "ts_ms": START_MS + offset_ms, "lsn": offset_ms, **image}


def make_envelope(table: str, op: str, offset_ms: int, image: dict | None) -> str:
    """Build a change event as the JSON envelope that a CDC connector emits."""
    images = (
        {"before": image, "after": None}
        if op == "d"
        else {"before": None, "after": image}
    )
    return json.dumps(
        {
            **images,
            "source": {"table": table, "lsn": offset_ms},
            "op": op,
            "ts_ms": START_MS + offset_ms,
        }
    )


def make_bronze_row(
    table: str | None, op: str | None, offset_ms: int, image: dict | str | None
) -> dict:
    """Build a change event as a bronze row. A string image is used verbatim."""
    return {
        **make_change(op, offset_ms, {}),
        "source_table": table,
        "before_json" if op == "d" else "after_json": (
            json.dumps(image) if isinstance(image, dict) else image
        ),
        "ingest_date": ms_to_datetime(START_MS + offset_ms).date(),
    }


def make_bronze_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a bronze DataFrame from tuples of ``make_bronze_row`` arguments."""
    return frame(spark, BRONZE_FIELDS, [make_bronze_row(*row) for row in rows])


def generate_city_changes(seed: int, count: int = 400, keys: int = 12) -> list[tuple]:
    """Generate shuffled ``CITIES`` changes with duplicates, nulls, timestamp ties and a hot key on a third of rows."""
    rng = random.Random(seed)
    changes = [
        (
            rng.choice("cuuuurd"),
            rng.randrange(40) * 15_000,
            lsn,
            0 if rng.random() < 1 / 3 else rng.randrange(keys),
            rng.choice(["Oslo", "Oslo", "Rome", None]),
            f"note {lsn}",
        )
        for lsn in range(count)
    ]
    changes += rng.choices(changes, k=count // 5)
    rng.shuffle(changes)
    return changes


def generate_shop_changes(
    table: str, seed: int, count: int, span_ms: int
) -> list[dict]:
    """Generate shuffled typed changes for a shop table, many per ID, with duplicates, invalid values and null keys."""
    rng = random.Random(seed)
    image_factories = {
        "customers": lambda: make_customer(
            rng.choice([None, 1, 1, 1, *range(1, 7)]),
            email=rng.choice(
                ["a@example.org", "b@example.org", "b@example.org", "no address", None]
            ),
            tier=rng.choice(["gold", "silver", None]),
        ),
        "orders": lambda: order(
            rng.choice([None, *range(30)]),
            customer_id=rng.choice([None, 1, 1, *range(1, 10)]),
            status=rng.choice(["PAID", *ORDER_STATUSES, *["placed"] * 6]),
            total_amount=rng.randrange(-100, 2000) / 100,
            created_at=rng.choice(
                ["2025-09-01T10:00:00Z", "2025-09-02T23:30:00-05:00", "soon", None]
            ),
        ),
        "order_items": lambda: item(
            rng.choice([None, *range(60)]),
            order_id=rng.choice([None, *range(32)]),
            quantity=rng.randrange(6),
        ),
    }
    step_ms = span_ms // 60
    changes = [
        make_change(
            rng.choice("cccuuud"), step_ms * rng.randrange(60), image_factories[table]()
        )
        | {"lsn": lsn}
        for lsn in range(count)
    ]
    changes += rng.choices(changes, k=count // 5)
    rng.shuffle(changes)
    return changes


class DataFolder:
    """A folder of Parquet tables that are appended to one file at a time."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.spark = spark
        self.path = str(path)

    def add(self, name: str, rows: Iterable[tuple | dict]) -> None:
        """Append rows to a table as a new Parquet file."""
        table_dir = Path(self.path, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(DATASETS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream with one file per micro-batch."""
        reader = self.spark.readStream.schema(to_ddl(DATASETS[name])).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(f"{self.path}/{name}.parquet")
