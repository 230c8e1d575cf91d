"""Tests for near-duplicate clustering, checked against brute-force pairwise edit distance."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from staylake.llm import near_duplicates, queries
from staylake.llm.order_minhash import OrderMinHash
from staylake.llm.tables import read_table
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    ascii_lower,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def kmers(text: str | None) -> list[int]:
    words = split_words(ascii_lower(text))
    return [
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    ]


def are_similar(left: list[int], right: list[int]) -> bool:
    """Return whether the edit distance is at most 20% of the longer length, computing the full matrix row by row."""
    offsets = row = np.arange(len(right) + 1)
    right_kmers = np.array(right)
    for i, kmer in enumerate(left, 1):
        costs = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_kmers != kmer)))
        row = np.minimum.accumulate(costs - offsets) + offsets
    return 5 * row[-1] <= max(len(left), len(right))


def get_cluster_ids(texts: list[str | None]) -> list[int]:
    sequences = list(map(kmers, texts))
    kmer_sets, labels = list(map(set, sequences)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and not kmer_sets[a].isdisjoint(kmer_sets[b])
            and are_similar(sequences[a], sequences[b])
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), "south"
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(("session", "growth"), [("spark", 3), ("spark_at_scale", 32)])
def test_duplicate_groups_match_brute_force(request, monkeypatch, session, growth):
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", growth)
    rng = Random(1)
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 70)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(0, 8)) for _ in range(70)),
        *[base_text.upper()] * 20,
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(10, 40))}" for _ in range(50)
    ]
    texts += ["one two", "One  two", "one three", "la " * 100, "la " * 110, "la " * 200]
    rng.shuffle(texts)

    expected = get_cluster_ids(texts)
    groups_df = near_duplicates.find_duplicate_groups(
        create_documents_from_texts(request.getfixturevalue(session), texts)
    )
    assert collect_sorted_rows(groups_df) == [
        (i, label, expected.count(label)) for i, label in enumerate(expected)
    ]


def test_signatures_are_sensitive_to_order():
    lines = [generate_text(Random(seed), 200) for seed in range(10)]
    texts = pa.array(
        [
            " ".join(lines),
            apply_random_edits(Random(0), " ".join(lines), 10),
            " ".join(reversed(lines)),
        ]
    )
    minhash = OrderMinHash(signatures=200)
    original, edited, reordered = np.array(minhash.sketch(texts).to_pylist())
    assert (original == edited).mean() > 0.8 > 0.1 > (original == reordered).mean()
    assert minhash.similar(texts.take([0, 0]), texts[1:]).tolist() == [True, False]


def test_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicates = [
        (2000, apply_random_edits(Random(2), rows[-1][1], 50), None, None),
        (2001, rows[6][1].upper(), None, None),
    ]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows + duplicates))
    deduplicated_df = near_duplicates.deduplicate(docs_df)
    expected = [rows[0], rows[3], rows[5], rows[8], rows[9], duplicates[1]]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source").collect(), expected
    )
    corpora.assert_conflicting_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_table(spark):
    assert (
        near_duplicates.deduplicate(create_documents_from_texts(spark, [])).collect()
        == []
    )


def test_exported_document_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids, texts = zip(
        *collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, ids[label], doc_id == ids[label])
        for doc_id, label in zip(ids, get_cluster_ids(texts))
    ]
    assert (
        collect_sorted_rows(
            queries.document_duplicate_groups(spark, data_dir),
            "doc_id",
            "class_id",
            "kept",
        )
        == expected
    )
