"""Benchmark contamination detection in a training corpus using suffix arrays.

Each task splits its documents into shards of whole texts, builds a suffix array over each shard's words and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The benchmark is sent to
the tasks in blocks of roughly `block_bytes`, and each block requires one pass over the corpus.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    to_list_array,
    to_struct_array,
    coverage_mask,
    run_start_mask,
    offsets_to_segment_ids,
    concat_ranges,
)
from staylake.llm.suffixes import SuffixArray
from staylake.llm.text import (
    ALPHANUMERIC,
    Words,
    chunk_batches,
    lowercase_ascii,
    make_text_udf,
)
from staylake.operators.sizing import materialize

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20
ROW_BYTES = 16
END_OF_TEXT, UNKNOWN_WORD = -1, -2


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is `window` consecutive words of a benchmark item, or the whole item if it is shorter. A document word
    matches if it falls within an occurrence of a window. A document is contaminated if it has at least one match
    and at least `percent` percent of its words match.
    """

    window: int = 13
    percent: int = 5


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `contaminated`, `item_ids` and `spans` for each row of `docs`.

    `benchmark` has `item_id` and `text`. `item_ids` holds the distinct ids of the items with a window in the
    document, and `spans` holds the matched word ranges as [`start`, `end`). A null text in either input has no
    words. Items with a null id still match but are omitted from `item_ids`. An empty benchmark produces no
    matches.
    """
    return _scan(docs.select("doc_id", "text"), benchmark, rule, block_bytes).select(
        "row.doc_id", "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by `contamination`. All other rows, including duplicates, are returned unchanged."""
    return (
        _scan(docs, benchmark, rule, block_bytes)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact prefix match in the corpus for each item suffix, keyed by `item_id` and `item_word`.

    `length` is the match length in words, and `doc_id` and `doc_word` locate one occurrence. Suffixes whose first
    word is not in the corpus are omitted. Items with the same id are aggregated together.
    """
    id_types = dict(benchmark.dtypes)["item_id"], dict(docs.dtypes)["doc_id"]
    schema = "item_id {}, item_word long, length long, doc_id {}, doc_word long".format(
        *id_types
    )

    def keep_longest(matches: DataFrame) -> DataFrame:
        longest = F.max(F.struct("length", "doc_id", "doc_word")).alias("best")
        return (
            matches.groupBy("item_id", "item_word")
            .agg(longest)
            .select("item_id", "item_word", "best.*")
        )

    block_matches = (
        materialize(
            keep_longest(
                docs.select("doc_id", "text").mapInArrow(
                    _BenchmarkBlock(block.toArrow()).longest_in, schema
                )
            )
        )
        for block in _partition_benchmark(benchmark, block_bytes)
    )
    return keep_longest(reduce(DataFrame.union, block_matches))


class _BenchmarkBlock:
    """A tokenized block of benchmark items. Suffixes are indexed by the position of their first word."""

    def __init__(self, items: pa.Table):
        words = Words.of(lowercase_ascii(items["text"]), ALPHANUMERIC)
        self.ids = items["item_id"].combine_chunks()
        self.words = words.strings().dictionary_encode()
        self.bounds = words.bounds
        self.item_of = offsets_to_segment_ids(words.bounds)

    def windows_in(self, texts: pa.StringArray, window_size: int) -> pa.StructArray:
        """Return `n_words`, the matched `spans` and the matching `item_ids` for each text."""
        suffix_array, offsets, steps = self._search(texts)
        required_lengths = np.minimum(np.diff(self.bounds), window_size)[self.item_of]
        hit_mask = np.zeros(len(suffix_array.tokens), bool)
        pairs = [np.zeros((0, 2), np.int64)]
        for length, suffixes, low, high in steps:
            is_full_match = required_lengths[suffixes] == length
            if is_full_match.any():
                # Identical windows share a suffix array range, so deduplicate them to expand each range only once.
                lows, first_idx, window_idx = np.unique(
                    low[is_full_match], return_index=True, return_inverse=True
                )
                sizes = high[is_full_match][first_idx] - lows
                positions = suffix_array.order[concat_ranges(lows, sizes)]
                hit_mask |= coverage_mask(positions, positions + length, len(hit_mask))
                text_idx = np.searchsorted(offsets, positions, "right") - 1
                text_pairs = _distinct_pairs(
                    np.repeat(np.arange(len(lows)), sizes), text_idx
                )
                pairs.append(
                    _join_on_window(
                        text_pairs,
                        _distinct_pairs(
                            window_idx, self.item_of[suffixes[is_full_match]]
                        ),
                    )
                )
        text_idx, item_idx = np.unique(np.concatenate(pairs), axis=0).T
        starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
        span_offsets = np.searchsorted(starts, offsets)
        text_starts = offsets[offsets_to_segment_ids(span_offsets)]
        return to_struct_array(
            n_words=np.diff(offsets) - 1,
            spans=to_list_array(
                to_struct_array(start=starts - text_starts, end=ends - text_starts),
                span_offsets,
            ),
            item_ids=to_list_array(
                self.ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(offsets))),
            ),
        )

    def longest_in(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each suffix's longest match per shard, if it is longer than in the task's earlier shards."""
        best_lengths = np.zeros(len(self.words), np.int64)
        for shard in chunk_batches(batches, SHARD_BYTES):
            suffix_array, offsets, steps = self._search(shard["text"])
            lengths = np.zeros_like(best_lengths)
            positions = np.zeros_like(best_lengths)
            for length, suffixes, low, _ in steps:
                lengths[suffixes], positions[suffixes] = length, suffix_array.order[low]
            improved = np.flatnonzero(lengths > best_lengths)
            best_lengths[improved] = lengths[improved]
            text_idx = np.searchsorted(offsets, positions[improved], "right") - 1
            yield pa.record_batch(
                {
                    "item_id": self.ids.take(self.item_of[improved]),
                    "item_word": improved - self.bounds[self.item_of[improved]],
                    "length": lengths[improved],
                    "doc_id": shard["doc_id"].take(text_idx),
                    "doc_word": positions[improved] - offsets[text_idx],
                }
            )

    def _search(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray, Iterator]:
        """Return a shard's suffix array, its per-text token offsets and the search steps for all benchmark suffixes."""
        words = Words.of(lowercase_ascii(texts), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        tokens = np.insert(
            encoded.indices.to_numpy().astype(np.int64), words.bounds[1:], END_OF_TEXT
        )
        suffix_array = SuffixArray.of(tokens, depth=np.diff(self.bounds).max(initial=1))

        block_word_ids = (
            pc.index_in(encoded.dictionary, self.words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        shard_word_ids = np.full(len(self.words.dictionary), UNKNOWN_WORD)
        shard_word_ids[block_word_ids[block_word_ids >= 0]] = np.flatnonzero(
            block_word_ids >= 0
        )
        pattern = shard_word_ids[self.words.indices.to_numpy()]
        steps = suffix_array.search(
            pattern, np.arange(len(pattern)), self.bounds[self.item_of + 1]
        )
        return suffix_array, words.bounds + np.arange(len(words.bounds)), steps


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    order = np.lexsort([right, left])
    left, right = left[order], right[order]
    return np.column_stack([left, right])[run_start_mask(left) | run_start_mask(right)]


def _join_on_window(text_pairs: np.ndarray, item_pairs: np.ndarray) -> np.ndarray:
    """Join sorted (window, text) pairs with (window, item) pairs and return the distinct (text, item) pairs."""
    starts, ends = (
        np.searchsorted(text_pairs[:, 0], item_pairs[:, 0], side)
        for side in ("left", "right")
    )
    return _distinct_pairs(
        text_pairs[concat_ranges(starts, ends - starts), 1],
        np.repeat(item_pairs[:, 1], ends - starts),
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition items into blocks of roughly `block_bytes`. The hash includes the text, as ids may be skewed."""
    items = benchmark.select("item_id", "text").where(F.col("text") != "").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]


def _scan(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_bytes: int
) -> DataFrame:
    """Return each input row as a `row` struct alongside its contamination results."""
    spans_type = "array<struct<start: long, end: long>>"
    ids_type = f"array<{dict(benchmark.dtypes)['item_id']}>"

    def add_block_matches(df: DataFrame, items: _BenchmarkBlock) -> DataFrame:
        return_type = f"n_words long, spans {spans_type}, item_ids {ids_type}"
        search_udf = make_text_udf(
            lambda texts: items.windows_in(texts, rule.window), return_type, SHARD_BYTES
        )
        # The explode prevents predicate pushdown of later filters, which would evaluate the UDF twice.
        return df.select(
            "*", F.explode(F.array(search_udf("row.text"))).alias("found")
        ).select(
            "row",
            "found.n_words",
            F.concat("spans", "found.spans").alias("spans"),
            F.array_union("item_ids", F.array_compact("found.item_ids")).alias(
                "item_ids"
            ),
        )

    scanned_df = docs.select(
        F.struct("*").alias("row"),
        F.array().cast(spans_type).alias("spans"),
        F.array().cast(ids_type).alias("item_ids"),
    )
    for i, block in enumerate(_partition_benchmark(benchmark, block_bytes)):
        scanned_df = add_block_matches(
            materialize(scanned_df) if i else scanned_df,
            _BenchmarkBlock(block.toArrow()),
        )
    n_hit = F.col("n_hit")
    return scanned_df.withColumn("n_hit", _count_covered_words("spans")).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))
    )


def _count_covered_words(spans_col: str) -> Column:
    """Count the distinct word positions covered by the spans. Spans from different blocks may overlap."""
    positions = F.flatten(
        F.transform(spans_col, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return F.size(F.array_distinct(positions)).cast("long")
