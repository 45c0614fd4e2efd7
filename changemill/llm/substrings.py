"""Exact substring deduplication across documents using suffix arrays (Lee et al., ACL 2022).

A corpus-wide suffix array is too large for one machine, and sharding by document would miss cross-shard duplicates.
Substrings are therefore partitioned by content, so that all occurrences of a substring reach the same shard:

1. Hash-partition the documents into blocks of a few megabytes. Steps 2, 3 and 5 reuse this single shuffle.
2. Emit each block's distinct anchors, about one per ten bytes, and assign a route to those found in multiple documents.
3. Shuffle the passages containing these anchors by route, deduplicating identical passages within each block.
4. Build each shard's suffix array by external induced sorting, and find duplicates from the longest common prefixes.
5. Cogroup the duplicate spans with their source blocks and remove them from the text.

Hashes are used only for partitioning. Duplicates are identified by exact byte comparison.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changemill.llm.frames import sample_at_most
from changemill.llm.suffixes.anchors import Anchoring
from changemill.llm.suffixes.blocks import (
    MESSAGE_SCHEMA,
    PASSAGE_SCHEMA,
    DEDUPLICATED_SCHEMA,
    TextBlock,
    route_shared_anchors,
)
from changemill.llm.suffixes.induction import MAX_DEPTH
from changemill.llm.suffixes.shards import SPAN_SCHEMA, search_shards
from changemill.llm.text import split_into_chunks, encode_utf8
from changemill.sources.files import HadoopFolder
from changemill.sources.scratch import new_scratch_path

MIN_BYTES = 50

_SAMPLE_CHUNK_BYTES = 1024


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 3 << 19,
    memory_bytes: int = 96 << 20,
    sample_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the removed ``spans`` (``start`` and ``stop`` byte
    offsets), the ``kept`` bytes, and their decoded ``text``, in which partially removed characters become U+FFFD.
    Matches are computed on the original input and never cross document boundaries. Null text is treated as empty.
    Rows with equal ids are not deduplicated against each other, and null ids sort last. Other columns are ignored.

    The remaining size parameters do not affect the result. A task sorts about ``shard_bytes`` at a time, or one whole
    route if that is larger, and spills data beyond ``memory_bytes`` to the shared scratch directory. The driver
    collects ``sample_bytes`` of text to detect frequent n-grams that would cause skew.
    """
    if not 0 < min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be from 1 to {MAX_DEPTH}")
    spark = docs.sparkSession
    text_size = F.length(encode_utf8("text"))
    total_bytes, num_chunks = (
        x or 0
        for x in docs.agg(
            F.sum(text_size), F.sum(F.ceil(text_size / _SAMPLE_CHUNK_BYTES))
        ).first()
    )
    sample_df = sample_at_most(
        split_into_chunks(docs, _SAMPLE_CHUNK_BYTES),
        sample_bytes // _SAMPLE_CHUNK_BYTES,
        num_chunks,
    )
    anchoring = Anchoring.from_sample(
        min_bytes, (row.piece for row in sample_df.collect())
    )

    num_blocks = max(
        total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
    )
    doc_hash = F.xxhash64("doc_id", "text")
    blocks_df = docs.select(
        F.pmod(doc_hash, F.lit(num_blocks)).alias("block"),
        F.col("doc_id").cast("long"),
        doc_hash.alias("draw"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
    ).repartition("block")

    def extract_anchors(rows: pa.Table) -> pa.Table:
        return TextBlock(rows).sightings(anchoring, num_blocks)

    def extract_passages(rows: pa.Table, routes: pa.Table) -> pa.Table:
        return TextBlock(rows).passages(anchoring, num_blocks, routes)

    def remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
        return TextBlock(rows).without(spans)

    spill_uri = HadoopFolder(spark, new_scratch_path(spark, "suffixes")).uri
    find_duplicate_spans = partial(
        search_shards, min_bytes, shard_bytes, spill_uri, memory_bytes
    )
    by_block = blocks_df.groupBy("block")
    anchors_df = by_block.applyInArrow(
        extract_anchors, from_arrow_schema(MESSAGE_SCHEMA)
    )
    routes_df = anchors_df.groupBy("bucket").applyInArrow(
        route_shared_anchors, from_arrow_schema(MESSAGE_SCHEMA)
    )
    passages_df = by_block.cogroup(routes_df.groupBy("block")).applyInArrow(
        extract_passages, from_arrow_schema(PASSAGE_SCHEMA)
    )
    routed_df = passages_df.repartition("route").sortWithinPartitions(
        "route", "precedence"
    )
    spans_df = routed_df.mapInArrow(
        find_duplicate_spans, from_arrow_schema(SPAN_SCHEMA)
    )
    deduplicated_df = by_block.cogroup(spans_df.groupBy("block")).applyInArrow(
        remove_spans, from_arrow_schema(DEDUPLICATED_SCHEMA)
    )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
