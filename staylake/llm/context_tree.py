"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision, conditioned on the earlier bits, has a context tree
over the preceding bytes. A node averages its own Krichevsky-Trofimov (KT) estimate with the product of its children,
so the root is a mixture over all possible context lengths. The trees are frozen after training, so a text's score
does not depend on the other texts being scored.

The model consists of counts of byte n-grams of length `depth + 1` and stays distributed. Nodes of depth 3 or more
that share a three-byte context are co-located in one shard and weighted there. Only the nodes up to depth 2, whose
number is bounded by the alphabet size, are collected and sent to every task.

Texts are normalized by lowercasing ASCII letters, joining words with single spaces and appending an end marker.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import Counts, run_start_mask, segment_sums, tallies
from staylake.llm.blocks import (
    ANSWERS,
    ShardedLookup,
    apply_lookups,
    build_responses,
    flatten_lists,
)
from staylake.llm.frames import shuffle_partitions
from staylake.llm.text import Words, byte_ngrams, chunk_batches, lowercase_ascii
from staylake.operators.sizing import materialize

END_MARKER = "\n"
SHARED_DEPTH = 2
MAX_DEPTH = 6
NGRAMS_PER_SHARD = 100_000
# Each model replica serves this many blocks per shard, which limits the load on the hottest shard.
BLOCKS_PER_SHARD = 4
# Knuth's constant for multiplicative hashing.
HASH_MULTIPLIER = 2654435761


class Nodes(NamedTuple):
    """Tree nodes at one depth. A key packs the decision's bit prefix, then the context with its oldest byte lowest."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray


class Level(NamedTuple):
    """Prediction parameters at one depth: each node's estimated probability of a 1 bit and its mixture weight."""

    key: np.ndarray
    estimate: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class ContextTree(ShardedLookup):
    """A fitted model for looking up per-byte code lengths. `counts` has `key` (a byte n-gram) and `n` (its count)."""

    depth: int
    counts: DataFrame | None
    shards: int
    shared_levels: Sequence[Level]

    columns = "score double, n_bytes long, bits_per_byte double"

    def __getstate__(self) -> dict:
        """Exclude `counts` from pickling, since tasks receive their counts through a shuffle."""
        return vars(self) | {"counts": None}

    def ask(self, block: Iterator[pa.RecordBatch]) -> Counts:
        ngrams = np.concatenate(
            [
                pd.unique(_extract_ngrams(chunk["text"], self.depth)[0])
                for chunk in block
            ]
        )
        return np.sort(pd.unique(ngrams)), ngrams[:0]

    def shard_of(self, keys: np.ndarray, num_blocks: int) -> np.ndarray:
        return (
            (keys >> 8 * (self.depth - 3)) % 256**3 * HASH_MULTIPLIER >> 16
        ) % self.shards

    def answer(self, requests: DataFrame, num_blocks: int) -> DataFrame:
        def lookup_code_lengths(shard_requests: pa.Table, counts: pa.Table) -> pa.Table:
            inverse, ngrams = pd.factorize(
                flatten_lists(shard_requests["keys"]), sort=True
            )
            levels = [*_deep_levels(counts, self.depth)[0], *self.shared_levels]
            return build_responses(
                shard_requests, _code_lengths(ngrams, levels)[inverse]
            )

        num_replicas = math.ceil(num_blocks / (BLOCKS_PER_SHARD * self.shards))
        replicas = self.counts.withColumn(
            "shard", _shard_column(self.depth, self.shards)
        ).withColumn(
            "copy",
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1).cast("long"))),
        )
        grouped_requests = requests.withColumn(
            "copy", F.col("block") % num_replicas
        ).groupBy("shard", "copy")
        return grouped_requests.cogroup(replicas.groupBy("shard", "copy")).applyInArrow(
            lookup_code_lengths, ANSWERS
        )

    def finish(
        self, chunk: pa.RecordBatch, lookup_fn: Callable[[np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        ngrams, offsets = _extract_ngrams(chunk["text"], self.depth)
        bits = segment_sums(lookup_fn(ngrams), offsets)
        n_bytes = np.diff(offsets)
        return {
            "score": -math.log10(2) * bits,
            "n_bytes": n_bytes,
            "bits_per_byte": bits / n_bytes,
        }


def fit(docs: DataFrame, depth: int = 4) -> ContextTree:
    """Fit a model on the full `text` of each row, with contexts of up to `depth` bytes. Rows are not deduplicated."""
    if not SHARED_DEPTH < depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SHARED_DEPTH + 1} to {MAX_DEPTH}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tallies(
            _extract_ngrams(chunk["text"], depth)[0] for chunk in chunk_batches(batches)
        )

    def compute_shared_nodes(shard: pa.Table) -> pa.Table:
        return pa.table(_deep_levels(shard, depth)[1]._asdict())

    partial_counts = docs.select("text").mapInArrow(count_ngrams, "key long, n long")
    counts = materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
    num_shards = max(
        math.ceil(counts.count() / NGRAMS_PER_SHARD),
        shuffle_partitions(docs.sparkSession),
    )
    shared_nodes = (
        counts.withColumn("shard", _shard_column(depth, num_shards))
        .groupBy("shard")
        .applyInArrow(
            compute_shared_nodes, "key long, zeros long, ones long, log_children double"
        )
        .groupBy("key")
        .sum(*Nodes._fields[1:])
        .toArrow()
    )
    nodes = _aggregate_nodes(
        Nodes(*(column.to_numpy() for column in shared_nodes.columns))
    )
    return ContextTree(
        depth, counts, num_shards, _weight_levels(nodes, SHARED_DEPTH + 1)[0]
    )


def score(docs: DataFrame, model: ContextTree) -> DataFrame:
    """Return `doc_id`, `score` (log10 probability), `n_bytes` and `bits_per_byte` for each row of `docs`.

    The end marker counts as a byte and is the only byte of a null or blank text. A model fitted on empty input
    assigns eight bits to every byte.
    """
    return apply_lookups(docs.select("doc_id", "text"), model)


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams (predicted byte highest) and per-text offsets. Texts are left-padded with end markers."""
    return byte_ngrams(
        Words.of(lowercase_ascii(texts)).joined(END_MARKER * depth, END_MARKER),
        depth + 1,
    )


def _shard_column(depth: int, num_shards: int) -> Column:
    """Return the column expression equivalent to `ContextTree.shard_of`."""
    return (
        F.shiftright(
            F.shiftright("key", 8 * (depth - 3)) % 256**3 * HASH_MULTIPLIER, 16
        )
        % num_shards
    )


def _bit_decisions(
    ngrams: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf node keys and bit values for each bit of the predicted byte."""
    marked_byte = 256 | ngrams >> 8 * depth
    context = ngrams % 256**depth
    for shift in reversed(range(8)):
        yield (
            marked_byte >> shift + 1
        ) << 8 * depth | context, marked_byte >> shift & 1


def _deep_levels(counts: pa.Table, depth: int) -> tuple[list[Level], Nodes]:
    """Return a shard's levels, deepest first, and its partial aggregates for the nodes at `SHARED_DEPTH`."""
    keys, bits = map(
        np.concatenate, zip(*_bit_decisions(counts["key"].to_numpy(), depth))
    )
    bit_counts = np.tile(counts["n"].to_numpy(), 8)
    leaves = _aggregate_nodes(
        Nodes(keys, bit_counts * (1 - bits), bit_counts * bits, np.zeros(len(keys)))
    )
    leaves = leaves._replace(log_children=_log_kt_estimate(leaves))
    levels, shared_nodes = _weight_levels(leaves, depth - SHARED_DEPTH)
    return [
        levels[0]._replace(weight=np.ones(len(leaves.key))),
        *levels[1:],
    ], shared_nodes


def _weight_levels(nodes: Nodes, num_levels: int) -> tuple[list[Level], Nodes]:
    """Weight `num_levels` levels bottom-up from `nodes`. Return the levels and the last level's parent nodes."""
    levels = []
    for _ in range(num_levels):
        log_kt = _log_kt_estimate(nodes)
        log_total = np.logaddexp(log_kt, nodes.log_children)
        levels.append(
            Level(
                nodes.key,
                (nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1),
                np.exp(log_kt - log_total),
            )
        )
        nodes = _aggregate_nodes(
            Nodes(nodes.key >> 8, nodes.zeros, nodes.ones, log_total - math.log(2))
        )
    return levels, nodes


def _aggregate_nodes(nodes: Nodes) -> Nodes:
    order = np.argsort(nodes.key, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(nodes.key[order]))
    return Nodes(
        nodes.key[order[run_starts]],
        *(np.add.reduceat(values[order], run_starts) for values in nodes[1:]),
    )


def _log_kt_estimate(nodes: Nodes) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of all bits observed at each node."""

    def log_gamma(values: np.ndarray) -> np.ndarray:
        inverse, unique_values = pd.factorize(values)
        return np.array([math.lgamma(value) for value in unique_values])[inverse]

    log_numerator = log_gamma(nodes.zeros + 0.5) + log_gamma(nodes.ones + 0.5)
    return log_numerator - log_gamma(nodes.zeros + nodes.ones + 1.0) - math.log(math.pi)


def _code_lengths(ngrams: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte. Nodes unseen in training predict 0.5."""
    lengths = np.zeros(len(ngrams))
    for keys, bits in _bit_decisions(ngrams, len(levels) - 1):
        prob_one = np.full(len(ngrams), 0.5)
        for level in levels:
            indices = np.searchsorted(level.key, keys)
            found = np.append(level.key, -1)[indices] == keys
            prob_one[found] += level.weight[indices[found]] * (
                level.estimate[indices[found]] - prob_one[found]
            )
            keys = keys >> 8
        lengths -= np.log2(np.where(bits, prob_one, 1 - prob_one))
    return lengths
