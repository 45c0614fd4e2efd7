"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 4 << 20


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting in chunks to avoid holding a batch of long texts in memory twice."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _MAX_BATCH_ROWS).columns
                ),
                strict=True
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches, flushing early once a batch's binary values reach ``_MAX_BATCH_BYTES``."""
    rows = iter(rows)
    for first_row in rows:
        batch_rows, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch_rows.append(row)
            batch_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if len(batch_rows) == _MAX_BATCH_ROWS or batch_bytes >= _MAX_BATCH_BYTES:
                break
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows, strict=True)], schema=schema
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open spans with the same group ID. Spans must be sorted by start."""
    if not len(starts):
        return starts, stops, group_ids
    running_max_stop = np.maximum.accumulate(stops)
    first_indices = np.flatnonzero(
        np.append(
            True,
            (starts[1:] > running_max_stop[:-1]) | (group_ids[1:] != group_ids[:-1]),
        )
    )
    return (
        starts[first_indices],
        np.maximum.reduceat(stops, first_indices),
        group_ids[first_indices],
    )
