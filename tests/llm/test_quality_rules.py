"""Tests for adaptive quality rules. The low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import quality_rules, queries
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_python_reference_on_edge_case_rows(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "c\n", "A\r\n", " \n", "#😀 ", " "]
    rows = [
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(120)),
        *make_edge_case_rows(),
    ]
    result_df = quality_rules.assess_quality(
        corpora.with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        result_df.select(*METRIC_COLUMNS).collect(),
        (compute_expected_metrics(*row[:2]) for row in rows),
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_uses_per_group_thresholds_with_fallback_for_small_groups(either_spark):
    rng = Random(2)

    def make_text(with_symbols: bool) -> str:
        return generate_text(rng, 80).replace(" ", "; $" if with_symbols else " ")

    rows = [(i, make_text(False), "north", None) for i in range(200)] + [
        (i, make_text(True), "north", "code") for i in range(40)
    ]
    rows += [
        (-1, make_text(True), "north", None),
        (-2, make_text(True), "north", "tiny"),
        (-3, make_text(False).upper(), None, None),
    ]
    rows += [
        (-4, "too short", "north", None),
        (-1, make_text(False), "north", "tiny"),
        (None, make_text(False), None, None),
    ]
    docs_df = corpora.with_conflicting_columns(
        documents(either_spark, rows + rows[-1:])
    )
    rejected_rows = collect_sorted_rows(
        quality_rules.assess_quality(docs_df).where("NOT kept"),
        "doc_id",
        "broken_rules",
    )
    assert rejected_rows == [
        (-4, []),
        (-3, ["capitals"]),
        (-2, ["symbols"]),
        (-1, ["symbols"]),
    ]
    filtered_df = quality_rules.filter_by_quality(docs_df)
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source").collect(),
        rows[:240] + rows[-2:] + rows[-1:],
    )
    corpora.assert_conflicting_columns_preserved(filtered_df, docs_df)


def test_merged_sketches_stay_within_error_bound(spark):
    rng = Random(3)
    texts = [
        " ".join(f"{i}{'x' * length}" for i in range(60))
        for length in rng.choices(range(60), k=101)
    ]
    metrics_df = quality_rules.measure(create_documents_from_texts(spark, texts))
    sketches = [
        quality_rules.sketch(metrics_df.where(F.col("key.doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    quartiles_df = quality_rules.compute_quartiles(
        sketches[0].union(sketches[1])
    ).where("signal = 'word_length' AND size(scope) = 2")
    expected = np.quantile(
        [len(text.replace(" ", "")) / 60 for text in texts],
        [0.25, 0.75],
        method="inverted_cdf",
    )
    assert quartiles_df.select("q1", "q3").first() == pytest.approx(
        expected, rel=quality_rules.RELATIVE_ERROR
    )


def test_physical_plan_has_no_python_udfs(spark, data_root):
    metrics_df = quality_rules.measure(
        spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    )
    assessments_df = quality_rules.apply_thresholds(
        metrics_df, quality_rules.compute_thresholds(quality_rules.sketch(metrics_df))
    )
    assert not re.findall("Python|Pandas|Arrow", get_physical_plan(assessments_df))


def test_handles_empty_table(spark):
    assert (
        quality_rules.filter_by_quality(
            create_documents_from_texts(spark, [])
        ).collect()
        == []
    )


def test_query_matches_reference_sql_and_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    assessments_df = queries.quality_assessments(spark, str(data_dir))
    assert_same_rows(
        assessments_df.select(*METRIC_COLUMNS).collect(),
        corpora.run_corpus_sql(data_dir, queries.QUALITY_MEASURES_SQL),
    )
    labelled_df = assessments_df.where("n_words >= 50").join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
