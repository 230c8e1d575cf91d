"""Tests for toxicity scoring. The insults, misspellings and sentences are synthetic."""

from random import Random

import pytest

from staylake.llm import queries, toxicity
from staylake.llm.tables import read_table
from staylake.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_COLUMNS = {"doc_id": "long", "toxic": "int"}


def predict_toxicity(
    spark, model: toxicity.ToxicityModel, texts: list[str | None]
) -> list[int]:
    return [
        predicted
        for _, predicted in collect_sorted_rows(
            toxicity.score(create_documents_from_texts(spark, texts), model),
            "doc_id",
            "predicted",
        )
    ]


def test_flags_misspellings_but_not_quotations(spark):
    cases = {
        "What a NINCOMPOOP.": 1,
        "you nincompop": 1,
        "nincompooop!": 1,
        "such a nincmopoop": 1,
        "n!ncompoop": 1,
        "oaf": 1,
        'He is 6" tall and an oaf': 1,
        '"Hello", oaf, "goodbye"': 1,
        "a nincmpop two edits away": 1,
        "An old oak, and a nincmpp three edits away": 0,
        'The sign read "go home, oaf" in red': 0,
        "Il a crié « nincompoop » hier": 0,
        "She was called an oaf": 0,
        None: 0,
    }
    model = toxicity.from_lexicon(["Nincompoop", "oaf"])
    assert dict(zip(cases, predict_toxicity(spark, model, list(cases)))) == cases
    hit = (
        toxicity.score(create_documents_from_texts(spark, ["you nincompop"]), model)
        .first()
        .hits[0]
    )
    assert hit.asDict() == {"word": 1, "term": "nincompoop", "edits": 1, "abuse": 1.0}


def test_matches_masked_elongated_and_two_edit_variants(spark):
    cases = {
        "sc*m s**m s!c*m": [("scum", 0), ("scum", 0)],
        "i*i#t bl*d": [("idiot", 0), ("blöd", 0)],
        "scuum 5cuuuum blööd": [("scum", 1), ("scum", 1), ("blöd", 1)],
        "1d10t a55": [("idiot", 1), ("ass", 1)],
        "nincmpop n*ncmpop": [("nincompoop", 2), ("nincompoop", 2)],
        "**scum** idiot!!!go": [("scum", 0), ("idiot", 0)],
        "**** ____ 455 as scam idol sc*": [],
        "m": [],
    }
    model = toxicity.from_lexicon(["scum", "idiot", "nincompoop", "ass", "blöd"])
    scores = (
        toxicity.score(create_documents_from_texts(spark, list(cases)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(
            zip(cases, ([(hit.term, hit.edits) for hit in row.hits] for row in scores))
        )
        == cases
    )
    strict_model = toxicity.from_lexicon(
        ["nincompoop", "oaf"], toxicity.ToxicityConfig(edit_lengths=(5,))
    )
    assert predict_toxicity(
        spark, strict_model, ["An old oak, and a nincmpop two edits away"]
    ) == [0]


@pytest.mark.parametrize("max_labels", [10**6, 400])
def test_fit_is_robust_to_duplicates_and_similar_benign_words(spark, max_labels):
    rng = Random(1)

    def add_context(word: str) -> str:
        return f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}"

    toxic_texts = [
        *(add_context(word) for word in ["blorvix", "snarkle"] * 15),
        *[add_context("blorvix by bystander")] * 30,
    ]
    texts = [*toxic_texts, *(add_context("sparkle") for _ in range(400))]
    labels_df = create_local_df(
        spark,
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))],
        LABEL_COLUMNS,
    )
    model = toxicity.fit(
        create_documents_from_texts(spark, texts),
        labels_df,
        options=toxicity.ToxicityConfig(max_lexicon_labels=max_labels),
    )
    assert sorted(model.terms) == ["blorvix", "snarkle"]
    unseen_texts = [
        *map(add_context, ["snarkle", "blorvex", "sparkle", "bystander"]),
        generate_text(rng, 50_000) + " blorvix",
    ]
    assert predict_toxicity(spark, model, unseen_texts) == [1, 1, 0, 0, 1]


def test_fit_never_truncates_learned_lexicon(spark):
    insults = [f"zq{chr(0x4E00 + i)}" for i in range(2100)]
    rng = Random(2)
    toxic_texts = [" ".join(rng.sample(insults, len(insults))) for _ in range(6)]
    docs_df = create_documents_from_texts(spark, [*toxic_texts, "kind words " * 50_000])
    labels_df = create_local_df(
        spark,
        [(i, int(i < len(toxic_texts))) for i in range(len(toxic_texts) + 1)],
        LABEL_COLUMNS,
    )
    model = toxicity.fit(docs_df, labels_df)
    assert sorted(model.terms) == insults
    assert predict_toxicity(spark, model, [f"you {insults[-1]}", "you kind"]) == [1, 0]
    with pytest.raises(ValueError, match="more than 2099 words"):
        toxicity.fit(
            docs_df, labels_df, options=toxicity.ToxicityConfig(max_terms=2099)
        )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels = [(None, 1), (1000, 1), (1001, None), (1003, 1), (1003, 0), (1004, 0)]
    scores_df = toxicity.score(
        docs_df, toxicity.fit(docs_df, create_local_df(spark, labels, LABEL_COLUMNS))
    )
    assert collect_sorted_rows(scores_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )
    assert all(0 <= row.score <= 1 for row in scores_df.collect())


def test_handles_empty_tables(spark):
    model = toxicity.fit(
        create_documents_from_texts(spark, []),
        create_local_df(spark, [], LABEL_COLUMNS),
        terms=["oaf"],
    )
    assert (
        predict_toxicity(spark, model, ["oaf", ""]),
        predict_toxicity(spark, model, []),
    ) == ([1, 0], [])


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, num_flagged, num_toxic = scores_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / num_flagged > 0.95
    assert true_positives / num_toxic > 0.9
