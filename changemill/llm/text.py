"""Column expressions for text processing. All of them treat null text as an empty string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches tokens delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes."""
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split the text into an array of words, preserving their order."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return F.size(split_words(text)).cast("long")


def document_key() -> Column:
    """Build a key for joining results back to documents, even with null or duplicate ids. Duplicate rows share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def split_into_chunks(
    df: DataFrame, chunk_bytes: int, *passthrough_cols: str
) -> DataFrame:
    """Explode ``text`` into one row per ``piece`` of at most ``chunk_bytes``, each with a pseudo-random ``draw``."""
    encoded = df.select(
        *passthrough_cols,
        encode_utf8("text").alias("whole"),
        F.xxhash64("doc_id", "text").alias("draw")
    )
    starts = F.sequence(F.lit(1), F.length("whole"), F.lit(chunk_bytes))
    exploded = encoded.filter(F.length("whole") > 0).withColumn(
        "start", F.explode(starts)
    )
    chunk = F.substring("whole", F.col("start"), chunk_bytes)
    return exploded.select(
        *passthrough_cols,
        chunk.alias("piece"),
        F.xxhash64("draw", "start").alias("draw")
    )
