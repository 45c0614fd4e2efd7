"""Brute-force reference implementations of operators in plain Python, shared by several test modules."""

from itertools import product

import numpy as np
import xxhash

from tests.llm.corpus import reference_words


def reference_fingerprint(text):
    words = [word.encode().lower() for word in reference_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_close_pairs(values, max_distance):
    return [
        (left, right)
        for left, right in product(values, values)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_substring_dedup(rows, min_length):
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(texts):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], sort_key)
    for (doc_id, _), (sort_key, data) in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < sort_key:
                duplicate_mask[start : start + min_length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), tuple(spans), np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()
