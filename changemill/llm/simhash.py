"""Detect near-duplicate documents with SimHash (Charikar, STOC 2002).

Two documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each connected component
forms a group. Finding the groups reads the texts once and never shuffles them. Exact duplicates share a fingerprint and
only distinct fingerprints are searched, so a group may contain any number of exact duplicates.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemill.llm.frames import limit_arrow_batch_size, unpack_row, pack_row
from changemill.llm.hamming import find_hamming_edges
from changemill.llm.text import document_key, encode_utf8
from changemill.operators.graph import find_component_roots
from changemill.operators.joins import lookup_join
from changemill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def compute_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long, by strict bitwise majority over the XXH64 of its word shingles.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([hash_text(data.as_py()) for data in texts], pa.int64())

    return F.arrow_udf(hash_batches, "long")(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    ``component_id`` is the smallest id in the group, or null if all its ids are null. Rows without an id are matched
    like any other. Texts without words form one group. Duplicate rows are preserved and other columns are ignored.
    """
    members_df = _assign_components(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", "root"
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(members_df, groups_df, ["root"], "inner").drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, preferring the smallest non-null id."""
    sort_key = F.struct(F.isnull("document.doc_id"), "document")
    groups = _assign_components(docs, shingle_words, max_distance).groupBy("root")
    canonical_df = groups.agg(F.min(sort_key)["document"].alias("document"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    # Match the join key type of canonical_df exactly, so the join needs no cast and reuses the window's shuffle.
    join_key = (
        document_key().cast(canonical_df.schema["document"].dataType).alias("document")
    )
    rows_df = docs.select(pack_row(), join_key).withColumn("repeat", row_number)
    return unpack_row(
        rows_df.filter("repeat = 1").join(canonical_df, "document", "left_semi")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and ``root``, the smallest fingerprint in its component."""
    hashed_df = docs.select(
        document_key().alias("document"),
        compute_simhash("text", shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize(limit_arrow_batch_size(hashed_df), "fingerprints")
    distinct_df = materialize(
        hashed_df.select("fingerprint").distinct(), "fingerprints"
    )
    roots_df = find_component_roots(
        find_hamming_edges(distinct_df, max_distance), "one", "other"
    )
    joined_df = lookup_join(
        hashed_df, roots_df.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
