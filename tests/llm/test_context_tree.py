"""Test context-tree scores and the unigram baseline against reference implementations."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import blocks, context_tree, queries, unigrams
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def get_coded_bits(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (preceding bits in the byte, context with the most recent byte first, value) for each coded bit."""
    data = ("\n" * depth + " ".join(split_words(ascii_lower(text))) + "\n").encode()
    return [
        (
            f"{data[pos]:08b}"[:bit],
            data[pos - depth : pos][::-1],
            data[pos] >> 7 - bit & 1,
        )
        for pos in range(depth, len(data))
        for bit in range(8)
    ]


def log_weighted(events: list[tuple[bytes, int]]) -> float:
    """Compute the log probability by the standard context-tree weighting recursion, with a sequential KT estimate."""
    bit_counts = [0, 0]
    log_estimate = 0.0
    children = defaultdict(list)
    for context, bit in events:
        log_estimate += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        np.logaddexp(log_estimate, sum(map(log_weighted, children.values())))
        - math.log(2)
        if children
        else log_estimate
    )


@pytest.mark.parametrize("depth", [3, 5])
def test_score_matches_sum_of_per_bit_log_probabilities(spark, monkeypatch, depth):
    # A tiny block size forces the model to be replicated.
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    train_texts = [
        "the cat sat on the mat",
        "The  CAT\tsat",
        "the cat sat on the mat",
        None,
        "thé chat",
    ]
    eval_texts = [*train_texts, "the bat", "", "😀 unseen"]
    events = defaultdict(list)
    for prefix, context, bit in (
        event for text in train_texts for event in get_coded_bits(text, depth)
    ):
        events[prefix].append((context, bit))

    def get_expected_score(text: str | None) -> float:
        log_probs = (
            log_weighted([*events[p], (c, bit)]) - log_weighted(events[p])
            for p, c, bit in get_coded_bits(text, depth)
        )
        return float(sum(log_probs) / math.log(10))

    result = context_tree.score(
        create_documents_from_texts(spark, eval_texts),
        context_tree.fit(create_documents_from_texts(spark, train_texts), depth),
    )
    assert_same_rows(
        result.select("doc_id", "score").collect(),
        enumerate(map(get_expected_score, eval_texts)),
    )


def test_unigram_baseline_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_text(Random(doc_id), 30).title(), "north", "web")
            for doc_id in range(9)
        ),
    ]
    held_out = [None if row[0] is None else row[0] % 4 == 0 for row in rows]
    tokens = [[*split_words(ascii_lower(row[1])), " end"] for row in rows]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if is_held_out is False
        for token in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1

    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "held_out", F.col("doc_id") % 4 == 0
    )
    result = unigrams.score_with_unigram_baseline(
        docs, context_tree.fit(docs)
    ).collect()
    assert all(row.score < 0 < row.bits_per_byte for row in result)
    assert_same_rows(
        (row[:6] for row in result),
        (
            (
                row[0],
                is_held_out,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                counts.total(),
                base_score,
            )
            for row, is_held_out, doc_tokens in zip(rows, held_out, tokens)
            for base_score in [
                math.fsum(
                    math.log10((counts[token] + 1) / smoothed_total)
                    for token in doc_tokens
                )
            ]
        ),
    )


def test_empty_tables(spark):
    empty_docs = create_documents_from_texts(spark, [])
    untrained_model = context_tree.fit(empty_docs)
    assert (
        context_tree.score(
            create_documents_from_texts(spark, ["any text"]), untrained_model
        )
        .first()
        .bits_per_byte
        == 8
    )
    assert (
        unigrams.score_with_unigram_baseline(
            empty_docs.withColumn("held_out", F.lit(False)), untrained_model
        ).collect()
        == []
    )


def test_held_out_exported_texts_compress_well(spark, data_root):
    held_out = queries.text_probabilities(spark, str(data_root / "sf0.01")).where(
        "held_out"
    )
    assert 1.5 < held_out.agg(F.median("bits_per_byte")).first()[0] < 2.6
