"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import Counts, merged, segment_sums
from staylake.llm.blocks import ShardedLookup, apply_lookups
from staylake.llm.text import Words, lowercase_ascii
from staylake.operators.sizing import materialize


def score_with_unigram_baseline(docs: DataFrame, *models: ShardedLookup) -> DataFrame:
    """Score each row's `text` with `models` and with a unigram baseline trained on rows that are not `held_out`.

    Tokens are the ASCII-lowercased words plus one end token. `base_score` sums log10((c + 1) / (N + V + 1)) over
    them, where c is a token's count among the N training tokens and V is the vocabulary size. Also returns `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens with c > 0) and N as `train_tokens`. Words are identified by a 64-bit
    hash. Null text is treated as empty, and rows with a null `held_out` are scored but excluded from training.
    """
    is_training = F.col("held_out").eqNullSafe(False)
    input_df = docs.select("doc_id", "held_out", is_training.alias("training"), "text")
    scored = materialize(apply_lookups(input_df, _WordCounts(), *models))
    n_docs, n_words, n_distinct = (
        scored.where("training")
        .agg(F.count("*"), F.sum("n_words"), F.sum("novelty"))
        .first()
    )
    train_tokens, vocab_size = (
        ((n_words + n_docs), round(n_distinct) + 1) if n_docs else (0, 0)
    )
    n_tokens = F.col("n_words") + 1
    base_score = (
        F.col("log_counts")
        + math.log10(n_docs + 1)
        - n_tokens * math.log10(train_tokens + vocab_size + 1)
    )
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + min(n_docs, 1)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        *scored.columns[scored.columns.index("novelty") + 1 :],
    )


class _WordCounts(ShardedLookup):
    """Sharded word count lookup: each block emits its local training counts and receives the global totals.

    `novelty` sums 1 / c over a text's in-vocabulary words, so its total over the training texts is the vocabulary size.
    """

    columns = "n_words long, known_words long, log_counts double, novelty double"

    def ask(self, block: Iterator[pa.RecordBatch]) -> Counts:
        def count_words(chunk: pa.RecordBatch) -> Counts:
            words = Words.of(lowercase_ascii(chunk["text"]))
            codes, keys = pd.factorize(words.hashes().view(np.int64), sort=True)
            is_training = np.repeat(
                chunk["training"].to_numpy(zero_copy_only=False), words.counts
            )
            return keys, np.bincount(codes[is_training], minlength=len(keys))

        return merged(map(count_words, block))

    def finish(
        self, chunk: pa.RecordBatch, lookup: Callable[[np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        words = Words.of(lowercase_ascii(chunk["text"]))
        counts = lookup(words.hashes().view(np.int64))
        return {
            "n_words": words.counts,
            "known_words": segment_sums(counts > 0, words.bounds),
            "log_counts": segment_sums(np.log10(counts + 1), words.bounds),
            "novelty": segment_sums((counts > 0) / np.maximum(counts, 1), words.bounds),
        }
