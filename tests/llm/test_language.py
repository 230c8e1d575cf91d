"""Tests for language identification."""

from random import Random

import pyarrow as pa
import pytest

from staylake.llm import language, queries
from staylake.llm.tables import read_table
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [
        (0, generate_text(rng, 200, lang), lang, "web")
        for lang in SYLLABLES
        for _ in range(10)
    ]
    mislabelled_row = (0, generate_text(rng, 100, "south"), "north", "web")
    return corpora.with_conflicting_columns(
        documents(spark, [*rows, mislabelled_row, *make_edge_case_rows()[:-2]])
    )


@pytest.fixture(scope="module")
def filters(training):
    return language.fit(training)


def test_detection_uses_full_text_and_ignores_case(spark, filters):
    rng = Random(2)
    mixed_text = (
        f"{generate_text(rng, 3000, 'north')} {generate_text(rng, 6000, 'south')}"
    )
    texts = [
        *(generate_text(rng, 3, lang).upper() for lang in SYLLABLES),
        mixed_text,
        None,
        "",
        "12 ½ — 😀 ́",
    ]
    predictions = collect_sorted_rows(
        language.detect_languages(create_documents_from_texts(spark, texts), filters)
    )
    assert [lang for _, lang, _ in predictions] == [
        *SYLLABLES,
        "south",
        "und",
        "und",
        "und",
    ]
    assert [round(score) for *_, score in predictions] == [1, 1, 1, 1, 0, 0, 0]


def test_corrects_for_false_positives_in_undersized_filter(training):
    undersized_filters = language.fit(training, slot_bits=11)
    # These n-grams are unseen and almost all distinct, so any match is a false positive.
    unseen_text = "".join(map(chr, Random(3).choices(range(0x4E00, 0x9FFF), k=20_000)))
    assert undersized_filters.false_positive_rates.max() > 0.3
    assert undersized_filters.shares(pa.array([unseen_text])).max() < 0.05


def test_supports_more_than_eight_languages(spark):
    langs = [chr(ord("a") + i) * 6 for i in range(20)]
    docs_df = documents(spark, [(i, lang, lang, "web") for i, lang in enumerate(langs)])
    assert collect_sorted_rows(
        language.detect_languages(docs_df, language.fit(docs_df)), "doc_id", "lang_pred"
    ) == list(enumerate(langs))


def test_drops_texts_in_unknown_languages(spark, filters):
    rows = [*make_edge_case_rows(), (1, "Ωχ ψξ φθ qqq xwz", "north", "web")]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows))
    filtered_df = language.filter_by_language_score(docs_df, filters)
    assert_same_rows(
        filtered_df.select("doc_id", "text").collect(),
        (row[:2] for row in rows if len(row[1] or "") > 100),
    )
    corpora.assert_conflicting_columns_preserved(filtered_df, docs_df)


def test_handles_empty_tables(spark, filters):
    empty_df = create_documents_from_texts(spark, [])
    assert collect_sorted_rows(
        language.detect_languages(
            create_documents_from_texts(spark, ["word"]), language.fit(empty_df)
        )
    ) == [(0, "und", 0.0)]
    assert language.detect_languages(empty_df, filters).collect() == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
