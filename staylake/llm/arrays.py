"""NumPy helpers for ragged arrays: a flat array split into segments by ascending `offsets` from 0 to its length."""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Counts = tuple[np.ndarray, np.ndarray]

TALLY_KEYS = 3_000_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range `[start, end)`."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def delta_compress(sorted_values: np.ndarray) -> bytes:
    """Compress ascending integers below 2**32 using delta encoding, byte shuffling and zlib."""
    deltas = np.diff(sorted_values, prepend=0).astype("<u4")
    return zlib.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def delta_decompress(data: bytes) -> np.ndarray:
    """Restore the integers compressed by `delta_compress`."""
    deltas = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.tobytes()
    return np.cumsum(np.frombuffer(deltas, "<u4"), dtype=np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merged(parts: Iterable[Counts]) -> Counts:
    """Merge (keys, counts) pairs, returning the distinct keys in ascending order and their total counts."""
    empty = np.zeros(0, np.int64)
    keys, counts = map(np.concatenate, zip((empty, empty), *parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def tallies(key_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts `n` per `key` for Spark to sum, flushing whenever about `TALLY_KEYS` keys are buffered."""
    buffer: list[Counts] = []
    for keys in key_arrays:
        buffer.append(np.unique(keys, return_counts=True))
        if sum(len(unique_keys) for unique_keys, _ in buffer) >= TALLY_KEYS:
            yield pa.record_batch(list(merged(buffer)), ["key", "n"])
            buffer = []
    yield pa.record_batch(list(merged(buffer)), ["key", "n"])
