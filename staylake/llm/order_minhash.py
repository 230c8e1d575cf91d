"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staylake.llm.alignment import banded_distance
from staylake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)
from staylake.llm.text import Words, lowercase_ascii

LOW_32_MASK = np.uint64(2**32 - 1)
SELECTED_SENTINEL = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches and compares texts as sequences of k-mers (shingles of `k` words, with ASCII letters lowercased).

    A text with fewer than `k` words has a single k-mer. The similarity of two texts is
    `1 - edit_distance / max_length`, computed over their k-mer sequences.

    A signature consists of the `sampled` k-mers with the smallest values under one hash function, in text order.
    Repeated k-mers are labelled by occurrence, so they count separately. Texts that share at least one of their
    `signatures` signatures are candidates. With the defaults, the false negative rate is 2 in 10,000 at the
    threshold and below 1 in 100 million at a similarity of 0.9.
    """

    k: int = 5
    threshold: float = 0.8
    sampled: int = 3
    signatures: int = 24

    def kmers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of k-mer hashes and each text's offsets into it."""
        words = Words.of(lowercase_ascii(texts))
        counts = np.maximum(words.counts - self.k + 1, 1)
        padded_offsets = lengths_to_offsets(counts + self.k - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        hashes = np.zeros(len(padded) - self.k + 1, np.uint64)
        for shift, factor in enumerate(mix64(np.arange(self.k)) | 1):
            hashes += factor * padded[shift : shift + len(hashes)]
        return mix64(
            hashes[concat_ranges(padded_offsets[:-1], counts)]
        ), lengths_to_offsets(counts)

    def sketch(self, texts: pa.Array) -> pa.ListArray:
        """Compute the signatures of each text."""
        kmers, offsets = self.kmers(texts)
        labels = hash_kmer_occurrences(kmers, offsets)
        lengths = np.diff(offsets)
        positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        seeds = mix64(np.arange(self.signatures) + self.k) | 1
        signatures = np.tile(seeds[:, None], len(texts))
        for signature, seed in zip(signatures, seeds):
            # Pack the position into the low 32 bits so that the minimum also gives the argmin.
            packed = (labels * seed) & ~LOW_32_MASK | positions
            sampled_indices = []
            for _ in range(self.sampled):
                min_positions = (
                    np.minimum.reduceat(packed, offsets[:-1]) & LOW_32_MASK
                ).astype(np.int64)
                sampled_indices.append(
                    offsets[:-1] + np.minimum(min_positions, lengths - 1)
                )
                packed[sampled_indices[-1]] = SELECTED_SENTINEL
            for indices in np.sort(sampled_indices, axis=0):
                signature[:] = mix64(signature ^ labels[indices])
        return to_list_array(
            signatures.T.ravel().view(np.int64),
            self.signatures * np.arange(len(texts) + 1),
        )

    def similar(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return whether each pair of texts meets the similarity threshold, using banded alignment."""
        sequences = []
        for texts in (left_texts, right_texts):
            kmers, offsets = self.kmers(texts)
            sequences += [
                np.split(kmers, offsets[1:-1]),
                np.split(hash_kmer_occurrences(kmers, offsets), offsets[1:-1]),
            ]
        return np.array([self._aligns(*pair) for pair in zip(*sequences)])

    def band(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance between similar texts when the longer one has `length` k-mers."""
        return np.floor((1 - self.threshold) * length + 1e-9).astype(np.int64)

    def _aligns(
        self,
        left: np.ndarray,
        left_labels: np.ndarray,
        right: np.ndarray,
        right_labels: np.ndarray,
    ) -> bool:
        min_length, max_length = sorted([len(left), len(right)])
        max_edits = int(self.band(max_length))
        # Two bounds let many pairs skip alignment: the main diagonal (upper) and one edit per missing k-mer (lower).
        if (
            max_length - np.count_nonzero(left[:min_length] == right[:min_length])
            <= max_edits
        ):
            return True
        num_missing = max_length - len(
            np.intersect1d(left_labels, right_labels, assume_unique=True)
        )
        return (
            num_missing <= max_edits
            and banded_distance(left, right, max_edits) is not None
        )


def hash_kmer_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its number of earlier occurrences in the same text."""
    keys = kmers + offsets_to_segment_ids(offsets).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(kmers))
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = positions - np.maximum.accumulate(
        np.where(run_start_mask(keys[order]), positions, 0)
    )
    return mix64(kmers + occurrence)
