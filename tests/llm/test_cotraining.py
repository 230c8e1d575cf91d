"""Test the co-trained quality classifier. The low-quality texts are synthetic."""

from random import Random

import pytest

from staylake.llm import cotraining, queries
from staylake.llm.cotraining import CoTrainingConfig
from staylake.llm.tables import read_table
from staylake.operators.sizing import materialize
from staylake.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_COLUMNS = {"doc_id": "long", "quality": "int"}


def test_text_view_learns_unlabeled_spam_from_metadata_pseudo_labels(spark):
    rng = Random(1)
    clean_rows = [(n, generate_text(rng, 60), "north", "library") for n in range(120)]
    symbol_spam = [
        (n, generate_text(rng, 60).replace(" ", "$$$ "), "north", "farm")
        for n in range(200, 240)
    ]
    uppercase_spam = [
        (n, generate_text(rng, 60).replace(" ", "!!! ").upper(), "north", "farm")
        for n in range(300, 380)
    ]
    features = materialize(
        cotraining.features(documents(spark, clean_rows + symbol_spam + uppercase_spam))
    )
    labels = create_local_df(
        spark,
        [*((n, 1) for n in range(40)), *((n, 0) for n in range(200, 240))],
        LABEL_COLUMNS,
    )

    baseline, cotrained = (
        cotraining.fit(features, labels, CoTrainingConfig(exchanges=count))
        for count in (0, 2)
    )
    baseline_score, cotrained_score = (
        cotraining.score(features.where("doc_id >= 300"), model)
        .selectExpr("max(content_score)")
        .first()[0]
        for model in (baseline, cotrained)
    )
    assert (baseline.received["content"], cotrained.received["content"]) == (0, 40)
    assert cotrained_score < min(0.01, baseline_score / 5)


@pytest.mark.parametrize(
    "labels",
    [[], [(1003, 1)], [(None, 1), (1000, None), (1003, 1), (1003, 0), (1005, 1)]],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scores = cotraining.classify(
        docs,
        create_local_df(spark, labels, LABEL_COLUMNS),
        CoTrainingConfig(exchanges=1),
    )
    assert collect_sorted_rows(scores, "doc_id") == collect_sorted_rows(docs, "doc_id")
    assert all(
        0 <= row.score <= 1 if labels else row.score == 0.5 for row in scores.collect()
    )


def test_empty_table(spark):
    labels = create_local_df(spark, [(1, 1)], LABEL_COLUMNS)
    assert (
        cotraining.classify(
            create_documents_from_texts(spark, []),
            labels,
            CoTrainingConfig(exchanges=1),
        ).collect()
        == []
    )


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    held_out = (
        queries.quality_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    )
    accuracy, bias = held_out.selectExpr(
        "avg(int(int(kept) = quality))", "avg(score - quality)"
    ).first()
    assert accuracy > 0.98
    assert abs(bias) < 0.02
