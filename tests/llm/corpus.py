"""Helpers for building small test corpora. All texts are synthetic, generated from syllables."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ba", "ke", "di", "mo", "lu", "ser", "tin", "vó", "zä", "ra", "pe", "nu")

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "draw",
    "count",
    "offset",
    "section",
    "label",
    "lines",
    "words",
    "part",
    "odd.name",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "Ünï code 😀 İstanbul ß"),
    (9005, "a repeated row of a few words"),
    (9005, "a repeated row of a few words"),
    (9006, "one id with two different texts"),
    (9006, "and this is the other of them"),
    (None, "a text that has no id at all"),
    (-(2**63), "the least of all ids"),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with a placeholder."""
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, source])`` rows, plus ``CONFLICTING_COLUMNS``, each set to its own name."""
    ids, texts, sources = (
        zip(*((*row, None)[:3] for row in rows), strict=True) if rows else ((), (), ())
    )
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.table([list(ids), list(texts), list(sources)], schema=schema)
    )
    return df.coalesce(2).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def preserves_other_columns(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
