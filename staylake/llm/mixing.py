"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

1. Each source's documents are concatenated in a seeded random order and repeated until its target is reached.
   This stream is split into equal-length blocks. The number of blocks is the source's quota.
2. The quotas are split between the two halves of the output shards by a multivariate hypergeometric draw,
   recursively down to single shards. Every tree node has its own seed, so each task can derive the quotas for its
   own shards. They sum exactly and have the same distribution as a global shuffle of all blocks.
3. Each shard takes its range of a permutation of each source's blocks and shuffles its documents locally.

Documents are never split. Each is assigned to the block that contains its midpoint, so a source misses its target
by at most half a document.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import concat_ranges, mix64
from staylake.llm.frames import (
    collect_at_most,
    wrap_with_key,
    hint_shuffle_hash,
    row_key,
    shuffle_partitions,
)
from staylake.llm.text import WORD_PATTERN
from staylake.operators.running import total, with_running_aggregates
from staylake.operators.sizing import materialize
from staylake.session import create_local_df

Source = str | None

MAX_SOURCES = 100_000
# NumPy's sampler requires a population below one billion, so very large mixtures use longer blocks.
MAX_BLOCKS = 10**9 - 2 * MAX_SOURCES
FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a mixture.

    The word budget is `scale` times the corpus word count and is allocated by `weights`. No source is read more
    than `max_epochs` times. Sources without a weight are excluded. Use the key `None` for the null source.
    """

    weights: Mapping[Source, float]
    scale: float = 1.0
    max_epochs: int = 2
    block_words: int = 4096
    blocks_per_shard: int = 256
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source, redistributing any shortfall to the other sources by weight."""
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError("A weight is negative.")
        targets = dict.fromkeys(sizes, 0.0)
        active_sources = [source for source in sizes if self.weights.get(source, 0) > 0]
        budget = self.scale * sum(sizes.values())
        weight_sum = sum(self.weights[source] for source in active_sources)
        for source in sorted(
            active_sources, key=lambda source: sizes[source] / self.weights[source]
        ):
            targets[source] = float(
                min(
                    budget * self.weights[source] / weight_sum,
                    self.max_epochs * sizes[source],
                )
            )
            budget = budget - targets[source]
            weight_sum = weight_sum - self.weights[source]
        return targets


class Corpus:
    """Documents with `doc_id`, `text` and `source`, whose sizes are computed once and reused across mixtures.

    A document's size is its word count. Documents with null or blank text have size 0 and are never sampled.
    Duplicate rows count as separate documents. A mixture depends only on the rows and the config, not on
    partitioning or row order.
    """

    def __init__(self, docs: DataFrame):
        metadata = F.struct("*").dropFields("text")
        self._rows = wrap_with_key(docs, row_key("text", F.to_json(metadata)))
        word_count = F.zeroifnull(F.regexp_count("row.text", F.lit(WORD_PATTERN))).cast(
            "long"
        )
        doc_sizes = self._rows.select("key", "row.source", word_count.alias("size"))
        self._sized = materialize(
            doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
        )
        totals = collect_at_most(
            self._sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows"))),
            MAX_SOURCES,
            "sources",
        )
        self.sizes: dict[Source, int] = dict(
            sorted(totals, key=lambda row: (row.source is None, row.source))
        )
        """Word count per source, in code point order with the null source last."""

    def mix(self, config: MixtureConfig) -> DataFrame:
        """Return one row per sampled occurrence of a document, with its `shard`, `position` in the shard and `epoch`.

        These columns overwrite input columns of the same name. Each shard is in a single partition, sorted by position.
        """
        samples = self._draws(self._laid_out(config), config).select(
            "key", "copy", "epoch", "shard"
        )
        local_order = [
            F.xxhash64("key", "copy", "epoch", F.lit(config.seed)),
            "key",
            "copy",
            "epoch",
        ]
        position = (
            F.row_number().over(Window.partitionBy("shard").orderBy(*local_order)) - 1
        )
        ranked = (
            self._rows.dropDuplicates(["key"])
            .join(hint_shuffle_hash(samples), "key")
            .withColumn("position", position)
        )
        row = F.col("row")
        for name in ("shard", "position", "epoch"):
            row = row.withField(name, F.col(name))
        return ranked.select(row.alias("row")).select("row.*")

    def usage(self, config: MixtureConfig) -> DataFrame:
        """Return sampling statistics with one row per document.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled), `source` and `shards`.
        """
        layout = materialize(self._laid_out(config))
        # The collected list is bounded because a document is sampled at most `max_epochs` times.
        doc_shards = (
            self._draws(layout, config)
            .groupBy("key", "copy")
            .agg(F.collect_list("shard").alias("shards"))
        )
        shards = F.sort_array(F.coalesce("shards", F.array()))
        return layout.join(doc_shards, ["key", "copy"], "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def _laid_out(self, config: MixtureConfig) -> DataFrame:
        """Return one row per document (`key`, `copy`) with its midpoint offset `middle` in one epoch of its source."""
        spark = self._sized.sparkSession
        targets = config.targets(self.sizes)
        sources = create_local_df(
            spark,
            [
                (source, stream_id, size, targets[source])
                for stream_id, (source, size) in enumerate(self.sizes.items())
            ],
            {
                "name": "string",
                "stream": "long",
                "source_size": "long",
                "target": "double",
            },
        )
        sort_hash = F.shiftrightunsigned(F.xxhash64("key", F.lit(config.seed)), 1)
        with_sort_key = self._sized.join(
            F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
        ).withColumn("order", F.struct(sort_hash.alias("lot"), "key"))
        # Bucket by the hash's leading bits so that even the largest source is split into about one range per task.
        bucket = F.shiftright("order.lot", 63 - shuffle_partitions(spark).bit_length())
        offsets = with_running_aggregates(
            with_sort_key,
            ["stream"],
            "order",
            bucket,
            before=total(F.col("size") * F.col("rows")),
        )
        copies = offsets.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
        )
        midpoint = F.col("before") + (F.col("copy") + 0.5) * F.col("size")
        return copies.select(
            "key",
            "copy",
            "source",
            "stream",
            "size",
            "source_size",
            "target",
            midpoint.alias("middle"),
        )

    def _draws(self, layout: DataFrame, config: MixtureConfig) -> DataFrame:
        """Return one row per `epoch` in which a document is sampled, with the `shard` its block is assigned to."""
        targets = np.array(list(config.targets(self.sizes).values()))
        block_words = max(config.block_words, math.ceil(targets.sum() / MAX_BLOCKS))
        quotas = np.ceil(targets / block_words).astype(np.int64)
        tree = SplittingTree(
            quotas, math.ceil(quotas.sum() / config.blocks_per_shard), config.seed
        )
        blocks = layout.sparkSession.range(tree.shards).mapInArrow(
            tree.blocks, "shard long, stream long, block long"
        )

        stream_offset: Column = F.col("epoch") * F.col("source_size") + F.col("middle")
        return (
            layout.withColumn("epoch", F.explode(F.lit(list(range(config.max_epochs)))))
            .where((F.col("size") > 0) & (stream_offset < F.col("target")))
            .withColumn("block", F.floor(stream_offset / block_words))
            .join(blocks, ["stream", "block"])
        )


@dataclass(frozen=True)
class SplittingTree:
    """Distributes `quotas[s]` blocks of each stream s across `shards` shards that differ by at most one block."""

    quotas: np.ndarray
    shards: int
    seed: int

    def leaves(
        self, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(shard, offsets, counts)` for each shard in `shard_range`.

        Per stream, `offsets` is the number of blocks in earlier shards and `counts` is the number in this shard.
        """
        num_blocks = int(self.quotas.sum())

        def descend(
            low: int, high: int, offsets: np.ndarray, counts: np.ndarray
        ) -> Iterator[tuple]:
            if high <= shard_range.start or low >= shard_range.stop:
                return
            if high - low == 1:
                yield low, offsets, counts
                return
            mid = (low + high) // 2
            left_size = (
                num_blocks * mid // self.shards - num_blocks * low // self.shards
            )
            left_counts = np.random.default_rng(
                [self.seed, low, high]
            ).multivariate_hypergeometric(counts, left_size)
            yield from descend(low, mid, offsets, left_counts)
            yield from descend(mid, high, offsets + left_counts, counts - left_counts)

        return descend(0, self.shards, np.zeros_like(self.quotas), self.quotas)

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the `stream` and `block` IDs assigned to each `shard`. Each batch must hold consecutive shard IDs."""
        for batch in batches:
            for shard, offsets, counts in self.leaves(
                range(batch[0][0].as_py(), batch[0][-1].as_py() + 1)
            ):
                streams = np.repeat(np.arange(len(counts)), counts)
                block_ids = self._permuted(streams, concat_ranges(offsets, counts))
                yield pa.record_batch(
                    {
                        "shard": np.full(len(block_ids), shard),
                        "stream": streams,
                        "block": block_ids,
                    }
                )

    def _permuted(self, streams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Apply a seeded permutation to each stream's blocks, using a Feistel network with cycle walking."""
        quotas = self.quotas[streams].astype(np.uint64)
        values = ranks.astype(np.uint64)
        half_bits = (np.frexp(quotas)[1].astype(np.uint64) + 1) // 2
        keys = mix64(mix64(streams) + np.uint64(self.seed))
        pending = np.arange(len(values))
        while len(pending):
            bits = half_bits[pending]
            mask = (np.uint64(1) << bits) - np.uint64(1)
            left = values[pending] >> bits
            right = values[pending] & mask
            for round_index in range(FEISTEL_ROUNDS):
                left, right = right, left ^ (
                    mix64(keys[pending] + FEISTEL_ROUNDS * right + round_index) & mask
                )
            values[pending] = left << bits | right
            pending = pending[values[pending] >= quotas[pending]]
        return values.astype(np.int64)
