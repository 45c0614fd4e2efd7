"""Benchmark contamination detection using size-partitioned MinHash containment search.

Containment is the fraction of a benchmark item's distinct word shingles that appear in a document, regardless of the
document's other content. Items are partitioned by shingle count, in powers of two. Each partition has its own MinHash
signature length: an item's k smallest hashes, with k slightly above the number of shingles that may be missing for
the partition's largest item. A document's signature for a partition is all of its hashes up to the largest one in
that partition, so the signature grows with the document and short items are still found in long texts.

An item is a candidate unless its missing signature hashes exceed the allowed number of missing shingles, so there are
no false negatives. Candidates are then verified against the actual shingles.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.llm.arrays import concat_ranges
from changemill.llm.frames import limit_arrow_batch_size, unpack_row, pack_row
from changemill.llm.text import document_key, encode_utf8
from changemill.operators.joins import lookup_join, union_by_name
from changemill.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BLOCK_BYTES = 16 << 20

# Signature hashes beyond the number allowed to be missing; each extra hash filters out more false positives.
_EXTRA_HASHES = 4

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``document`` (id and text hash), ``item_id`` and ``containment`` for each item found in a document.

    Case and ASCII punctuation are ignored. An item shorter than one shingle must appear in full, and texts that are
    null or have no words never match. The benchmark (``item_id``, ``text``) is split by size into blocks of about
    ``block_bytes`` that are sent to the tasks. Each block takes one scan of the documents, which are not shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts = limit_arrow_batch_size(docs).select(
        document_key().alias("document"), encode_utf8("text").alias("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), encode_utf8("text").alias("text")
    ).distinct()
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    schema = f"document {texts.schema['document'].dataType.simpleString()}, item_id long, containment double"

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            (F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id)
            & (F.length("text") > 0)
        )
        index = BenchmarkIndex(
            [(row.item_id, bytes(row.text)) for row in block_items.collect()],
            shingle_words,
            min_containment,
        )
        return materialize(
            texts.mapInArrow(partial(_search_index, index), schema), "contamination"
        )

    return union_by_name(map(search_block, range(n_blocks)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and their maximum ``containment`` (0 if none).

    Existing columns with these names are replaced. Rows with null or duplicate ids are evaluated on their own text. An
    item with a null id counts as a match but is not listed. ``search_options`` is passed to ``find_benchmark_matches``.
    """
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    matches = (
        find_benchmark_matches(docs, benchmark, **search_options)
        .groupBy("document")
        .agg(item_ids, F.max("containment").alias("most"))
    )
    result_cols = {
        "contaminated": F.isnotnull("most"),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<long>")),
        "containment": F.zeroifnull("most"),
    }
    return unpack_row(
        lookup_join(
            docs.select(pack_row(), document_key().alias("document")),
            matches,
            ["document"],
        ),
        result_cols,
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. An empty benchmark keeps all rows."""
    matches = find_benchmark_matches(docs, benchmark, **search_options).select(
        "document"
    )
    return unpack_row(
        docs.select(pack_row(), document_key().alias("document")).join(
            matches, "document", "left_anti"
        )
    )


class BenchmarkIndex:
    """A MinHash signature index over one block of benchmark items."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, bytes]],
        shingle_words: int,
        min_containment: float,
    ) -> None:
        self._items = items
        self._share = Fraction(str(min_containment))
        by_size: dict[tuple[int, int], dict[int, np.ndarray]] = defaultdict(dict)
        for item_index, (_, text) in enumerate(items):
            if words := _tokenize(text):
                width = min(shingle_words, len(words))
                hashes = dict(
                    zip(
                        _iter_shingles(words, width),
                        _hash_shingles(_hash_words(words), width),
                        strict=True,
                    )
                )
                by_size[width, len(hashes).bit_length()][item_index] = np.sort(
                    np.array(list(hashes.values()))
                )
        self._partitions: dict[int, list[_IndexPartition]] = {}
        for (width, _), hashes_by_item in by_size.items():
            self._partitions.setdefault(width, []).append(
                _IndexPartition(hashes_by_item, self._share)
            )

    def contained_in(self, text: bytes) -> Iterator[tuple[int | None, float]]:
        """Yield the id and exact containment of each item found in the text."""
        words = _tokenize(text)
        word_hashes = _hash_words(words)
        for width, partitions in self._partitions.items():
            hashes = np.sort(_hash_shingles(word_hashes, width))
            candidates = [
                item_index
                for partition in partitions
                for item_index in partition.candidates(hashes)
            ]
            doc_shingles = set(_iter_shingles(words, width)) if candidates else set()
            for item_index in candidates:
                item_id, item_text = self._items[item_index]
                item_shingles = set(_iter_shingles(_tokenize(item_text), width))
                if (overlap := len(item_shingles & doc_shingles)) >= self._share * len(
                    item_shingles
                ):
                    yield item_id, overlap / len(item_shingles)


class _IndexPartition:
    """An inverted index from sorted signature hashes to items of similar size."""

    def __init__(
        self, hashes_by_item: dict[int, np.ndarray], min_containment: Fraction
    ) -> None:
        sizes = np.array([len(hashes) for hashes in hashes_by_item.values()])
        min_overlaps = np.array(
            [math.ceil(min_containment * size) for size in sizes.tolist()]
        )
        signature_length = (sizes - min_overlaps).max() + _EXTRA_HASHES
        signatures = np.concatenate(
            [hashes[:signature_length] for hashes in hashes_by_item.values()]
        )
        order = signatures.argsort()
        lengths = np.minimum(sizes, signature_length)
        self._hashes = signatures[order]
        self._owners = np.repeat(np.arange(len(sizes)), lengths)[order]
        self._numbers = np.array(list(hashes_by_item))
        self._min_hits = lengths - (sizes - min_overlaps)
        self._min_shingles = min_overlaps.min()

    def candidates(self, hashes: np.ndarray) -> Sequence[int]:
        """Return the indices of candidate items, given a document's sorted shingle hashes."""
        if len(hashes) < self._min_shingles:
            return ()
        signature = hashes[: hashes.searchsorted(self._hashes[-1], "right")]
        shared_hashes = signature[
            self._hashes[self._hashes.searchsorted(signature)] == signature
        ]
        if not len(shared_hashes):
            return ()
        starts, stops = (
            self._hashes.searchsorted(np.unique(shared_hashes), side)
            for side in ("left", "right")
        )
        local_indices, hits = np.unique(
            self._owners[concat_ranges(starts, stops - starts)], return_counts=True
        )
        return self._numbers[
            local_indices[hits >= self._min_hits[local_indices]]
        ].tolist()


def _search_index(
    index: BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if matches := [
            (i, *hit)
            for i, text in enumerate(batch["text"])
            for hit in index.contained_in(text.as_py())
        ]:
            row_indices, item_ids, containments = zip(*matches, strict=True)
            columns = [
                batch["document"].take(list(row_indices)),
                pa.array(item_ids, pa.int64()),
                pa.array(containments),
            ]
            yield pa.record_batch(columns, ["document", "item_id", "containment"])


def _tokenize(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _iter_shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[start:] for start in range(width)), strict=False)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes
    for start in range(1, width):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[start:]
    return hashes
