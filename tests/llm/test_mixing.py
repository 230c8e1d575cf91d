"""Tests for mixing sources according to target weights."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from staylake.llm import queries
from staylake.llm.mixing import Corpus, MixtureConfig, SplittingTree
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def test_redistributes_source_shortfall_by_weight():
    config = MixtureConfig({"a": 5, "b": 2, "c": 1, None: 1, "empty": 9}, scale=1.5)
    targets = config.targets(
        {"a": 10, "b": 150, "c": 400, None: 240, "empty": 0, "unweighted": 0}
    )
    assert targets == {
        "a": 20,
        "b": 300,
        "c": 440,
        None: 440,
        "empty": 0,
        "unweighted": 0,
    }
    assert MixtureConfig({"a": 1}, scale=9).targets({"a": 10, "b": 10}) == {
        "a": 20,
        "b": 0,
    }


def test_assigns_each_block_exactly_once_across_balanced_shards():
    tree = SplittingTree(np.array([1000, 0, 1, 37, 256]), shards=13, seed=5)
    batches = [
        pa.record_batch({"id": list(shards)})
        for shards in (range(0, 4), range(4, 5), range(5, 13))
    ]
    assignments = pa.Table.from_batches(tree.blocks(batches)).to_pydict()
    expected = [
        (stream, block)
        for stream, quota in enumerate(tree.quotas)
        for block in range(quota)
    ]
    assert sorted(zip(assignments["stream"], assignments["block"])) == expected
    assert set(Counter(assignments["shard"]).values()) == {99, 100}
    assert 400 < np.mean(assignments["block"][:60]) < 600


def test_shard_quota_is_hypergeometric():
    counts = [
        next(SplittingTree(np.array([30, 70]), 5, seed).leaves(range(3, 4)))[2][0]
        for seed in range(2000)
    ]
    assert (np.mean(counts), np.var(counts)) == pytest.approx(
        (6, 20 * 0.3 * 0.7 * 80 / 99), rel=0.08
    )


def test_mix_meets_targets_and_is_independent_of_partitioning(spark, spark_at_scale):
    rng = Random(1)
    sources = rng.choices(["hot", "small", None, "unweighted"], [6, 1, 2, 1], k=400)
    rows = [
        (i, generate_text(rng, rng.randint(1, 40)), "north", source)
        for i, source in enumerate(sources)
    ]
    rows += [rows[sources.index("hot")]] * 100
    config = MixtureConfig(
        {"hot": 1, "small": 5, None: 1}, scale=0.6, block_words=50, blocks_per_shard=20
    )
    corpus = Corpus(documents(spark, rows))
    mix_df = corpus.mix(config)
    columns = ("shard", "position", "doc_id", "epoch")

    word_counts = Counter()
    shard_positions = defaultdict(list)
    for row in mix_df.collect():
        word_counts[row.source] += len(split_words(row.text))
        shard_positions[row.shard].append(row.position)
    assert all(
        abs(word_counts[source] - target) <= 20
        for source, target in config.targets(corpus.sizes).items()
    )
    assert (word_counts["small"], word_counts["unweighted"]) == (
        2 * corpus.sizes["small"],
        0,
    )
    assert len(shard_positions) > 4 and all(
        positions == list(range(len(positions)))
        for positions in shard_positions.values()
    )
    assert collect_sorted_rows(
        corpus.usage(config).selectExpr("doc_id", "explode(shards)")
    ) == collect_sorted_rows(mix_df, "doc_id", "shard")

    repartitioned_mix_df = Corpus(
        documents(spark_at_scale, rows[::-1]).repartition(7)
    ).mix(config)
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*(row|first)#",
                get_physical_plan(repartitioned_mix_df),
            )
        )
        == 2
    )
    assert collect_sorted_rows(repartitioned_mix_df, *columns) == collect_sorted_rows(
        mix_df, *columns
    )


def test_handles_edge_case_rows(spark):
    docs_df = corpora.with_conflicting_columns(documents(spark, make_edge_case_rows()))
    corpus = Corpus(docs_df.withColumn("shard", docs_df.lang))
    config = MixtureConfig({"web": 1, None: 1}, scale=2)
    mix_df = corpus.mix(config)
    assert Counter(collect_sorted_rows(mix_df, "doc_id", "text")) == Counter(
        2 * [row[:2] for row in make_edge_case_rows() if split_words(row[1])]
    )
    assert mix_df.dtypes[-3:] == [
        ("shard", "bigint"),
        ("position", "int"),
        ("epoch", "int"),
    ]
    corpora.assert_conflicting_columns_preserved(mix_df, docs_df)
    assert collect_sorted_rows(
        corpus.usage(config).where("taken = 2 * size"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    corpus = Corpus(create_documents_from_texts(spark, texts))
    assert (
        corpus.mix(MixtureConfig({"web": 1})).count(),
        corpus.usage(MixtureConfig({"web": 1})).count(),
    ) == (0, len(texts))


def test_default_mix_meets_targets_on_exported_documents(spark, data_root):
    usage_pdf = queries.source_mix(spark, str(data_root / "sf0.01")).toPandas()
    source_stats = usage_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * usage_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (usage_pdf["taken"] <= 2 * usage_pdf["size"]).all()
