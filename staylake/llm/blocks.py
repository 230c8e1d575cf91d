"""Sharded lookup of every document's tokens in a table that is too large to broadcast.

Exploding a corpus into tokens multiplies its size and causes skew, as all occurrences of a common token go to one
task. Instead, documents are hash-partitioned into blocks of bounded size. Each block requests its distinct keys once,
batched into one row per table shard, and receives the responses in the same order.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    Counts,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from staylake.llm.frames import shuffle_partitions
from staylake.llm.text import chunk_batches

BLOCK_BYTES = 12 * 2**20
REQUESTS = "block long, shard long, keys array<long>, notes array<long>"
ANSWERS = "block long, shard long, values array<double>"


class ShardedLookup(ABC):
    """Base class for lookups that request keys per block, resolve them per shard and compute output columns."""

    columns: str

    @abstractmethod
    def ask(self, block: Iterator[pa.RecordBatch]) -> Counts:
        """Return the block's distinct keys in ascending order, and one payload per key (`notes`) or an empty array."""

    def shard_of(self, keys: np.ndarray, num_blocks: int) -> np.ndarray:
        """Return the shard id for each key. The default suits keys that are already hashed."""
        return keys % num_blocks

    def answer(self, requests: DataFrame, num_blocks: int) -> DataFrame:
        """Return one `ANSWERS` row per `REQUESTS` row. By default, a key's value is the sum of its payloads."""

        def sum_by_key(shard_requests: pa.Table) -> pa.Table:
            codes, _ = pd.factorize(flatten_lists(shard_requests["keys"]))
            return build_responses(
                shard_requests,
                np.bincount(codes, flatten_lists(shard_requests["notes"]))[codes],
            )

        return requests.groupBy("shard").applyInArrow(sum_by_key, ANSWERS)

    @abstractmethod
    def finish(
        self, chunk: pa.RecordBatch, get_values: Callable[[np.ndarray], np.ndarray]
    ) -> dict:
        """Compute the output `columns` for a chunk of the block's rows, as NumPy or Arrow arrays."""


def apply_lookups(docs: DataFrame, *lookups: ShardedLookup) -> DataFrame:
    """Replace `text` with the output columns of the lookups. All lookups share a single shuffle of the text."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES), shuffle_partitions(docs.sparkSession)
    )
    passthrough_schema = docs.drop("text").schema
    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("*"), F.lit(num_blocks))
    ).repartition(num_blocks, "block")

    def route_keys(
        lookup: ShardedLookup, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, payloads = lookup.ask(chunk_batches(block.to_batches()))
        shards = lookup.shard_of(keys, num_blocks)
        order = np.argsort(shards, kind="stable")
        return (
            keys[order],
            payloads[order] if len(payloads) else payloads,
            shards[order],
        )

    def get_responses(lookup_id: int, lookup: ShardedLookup) -> DataFrame:
        def build_requests(block: pa.Table) -> pa.Table:
            keys, payloads, shards = route_keys(lookup, block)
            shard_starts = np.flatnonzero(run_start_mask(shards))
            offsets = np.append(shard_starts, len(keys))
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(shard_starts)),
                    "shard": shards[shard_starts],
                    "keys": to_list_array(keys, offsets),
                    "notes": to_list_array(
                        payloads, np.minimum(offsets, len(payloads))
                    ),
                }
            )

        requests = blocks.groupBy("block").applyInArrow(build_requests, REQUESTS)
        return lookup.answer(requests, num_blocks).withColumn(
            "lookup", F.lit(lookup_id)
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        columns = {name: block[name] for name in passthrough_schema.names}
        for index, lookup in enumerate(lookups):
            keys = pd.Index(route_keys(lookup, block)[0])
            values = flatten_lists(
                responses.filter(pc.equal(responses["lookup"], index)).sort_by("shard")[
                    "values"
                ]
            )
            results = [
                lookup.finish(
                    chunk, lambda query_keys: values[keys.get_indexer(query_keys)]
                )
                for chunk in chunk_batches(block.to_batches())
            ]
            columns |= {
                name: pa.chunked_array([result[name] for result in results])
                for name in results[0]
            }
        return pa.table(columns)

    responses = reduce(
        DataFrame.union,
        (get_responses(*indexed_lookup) for indexed_lookup in enumerate(lookups)),
    )
    schema = ", ".join(
        [passthrough_schema.toDDL(), *(lookup.columns for lookup in lookups)]
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build the `ANSWERS` rows, given one value per requested key in `flatten_lists` order."""
    offsets = lengths_to_offsets(pc.list_value_length(requests["keys"]).to_numpy())
    return requests.select(["block", "shard"]).append_column(
        "values", to_list_array(values.astype(np.float64), offsets)
    )
