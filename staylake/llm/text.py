"""Tokenize Arrow text columns into words and byte n-grams without allocating a Python object per word."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Chunk limits that bound memory per task. An oversized text gets its own chunk and is never split.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 4096


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_SPACE = byte_class(WORD_PATTERN.encode())
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xff]")
ALPHABETIC = byte_class(rb"[a-z\x80-\xff]")


def filled(texts: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """Return a contiguous string array with nulls replaced by empty strings."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return texts.cast(pa.string()).fill_null("")


def lowercase_ascii(texts: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """Lowercase ASCII letters, treating nulls as empty strings."""
    return pc.ascii_lower(filled(texts))


def normalize_text(texts: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """Fill nulls, lowercase, and replace non-ASCII characters other than letters and marks with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(filled(texts)), r"[^\x00-\x7F\pL\pM]", " "
    )


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices covering at most `max_bytes` of text, or a single oversized row."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], max_bytes):
            yield batch[rows]


def make_text_udf(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to one chunk of texts at a time, with nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(filled(texts[rows])) for rows in chunk_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def to_utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the per-text offsets into them."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_ngrams(texts: pa.StringArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's byte n-grams (n <= 7) as little-endian integers, and the per-text offsets into them."""
    data, offsets = to_utf8_bytes(texts)
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[concat_ranges(offsets[:-1] + counts, np.diff(offsets) - counts)] = (
        False
    )
    return (_uint64_windows(data) & np.uint64(256**n - 1)).view(np.int64)[
        is_valid_start
    ], lengths_to_offsets(counts)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges of `data`. Text i has words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, word_bytes: np.ndarray = NON_SPACE) -> Self:
        """Tokenize texts into maximal runs of bytes in the `word_bytes` class."""
        data, text_offsets = to_utf8_bytes(texts)
        in_word = word_bytes.take(data)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        return cls(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.StringArray:
        """Return all words as a flat string array."""
        offsets = lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        word_data = self.data[self.inside]
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_data)
        )

    def joined(self, prefix: str = "", suffix: str = "") -> pa.StringArray:
        """Join each text's words with single spaces, adding `prefix` and `suffix` to the result."""
        texts = pc.binary_join(to_list_array(self.strings(), self.bounds), " ")
        return pc.binary_join_element_wise(prefix, texts, suffix, "")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        windows = _uint64_windows(self.data)

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return mix64(
                mix64(windows[positions] << excess_bits) + remaining.astype(np.uint64)
            )

        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        np.add.at(
            hashes,
            word_ids,
            hash_block(self.starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return hashes


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the sliding 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
