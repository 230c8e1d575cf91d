"""Test benchmark decontamination against brute-force and SQL reference implementations."""

import re
from random import Random

import pytest

from staylake.llm import queries
from staylake.llm.decontamination import (
    ContaminationRule,
    contamination,
    decontaminate,
    longest_matches,
)
from staylake.session import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    ascii_lower,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)

ITEM_COLUMNS = {"item_id": "long", "text": "string"}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_repetitive_text(rng: Random, max_words: int) -> str:
    return " ".join(
        rng.choices(["a", "A,", "b", "é", "c-d"], k=rng.randint(0, max_words))
    )


@pytest.mark.parametrize(
    "block_bytes", [2**20, 200], ids=["one_block", "several_blocks"]
)
def test_contamination_matches_brute_force_search(spark, block_bytes):
    rng = Random(1)
    rows = [
        *((doc_id, generate_repetitive_text(rng, 60)) for doc_id in range(40)),
        *make_edge_case_rows()[:-1],
    ]
    items = [
        *((i // 2, generate_repetitive_text(rng, 9)) for i in range(16)),
        (20, None),
        (21, "?"),
        (None, "b b"),
    ]

    def get_expected_row(doc_id: int, text: str | None) -> tuple:
        doc_words = words(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_words in (
            (item_id, words(item)) for item_id, item in items if words(item)
        ):
            size = min(5, len(item_words))
            ngrams = [
                item_words[pos : pos + size]
                for pos in range(len(item_words) - size + 1)
            ]
            for pos in (
                pos
                for pos in range(len(doc_words))
                if doc_words[pos : pos + size] in ngrams
            ):
                hit_positions |= set(range(pos, pos + size))
                item_ids |= {item_id} - {None}
        return (
            doc_id,
            len(doc_words),
            len(hit_positions),
            bool(hit_positions) and 2 * len(hit_positions) >= len(doc_words),
            sorted(item_ids),
        )

    result = contamination(
        documents(spark, rows),
        create_local_df(spark, items, ITEM_COLUMNS),
        ContaminationRule(5, 50),
        block_bytes,
    )
    actual = [(*row[:4], sorted(row.item_ids)) for row in result.collect()]
    assert_same_rows(actual, (get_expected_row(*row[:2]) for row in rows))


def test_longest_matches_have_maximal_length_and_correct_offsets(spark):
    rng = Random(2)
    texts = [generate_repetitive_text(rng, 30) for _ in range(10)]
    items = [generate_repetitive_text(rng, 15) + " unseen a" for _ in range(4)]
    corpus = " | ".join(" ".join(words(text)) for text in texts)
    matches = longest_matches(
        create_documents_from_texts(spark, texts),
        create_local_df(spark, enumerate(items), ITEM_COLUMNS),
    ).collect()
    assert len(matches) == sum(len(words(item)) - 1 for item in items)
    for item_id, item_start, length, doc_id, doc_start in matches:
        suffix = words(items[item_id])[item_start:]
        assert words(texts[doc_id])[doc_start : doc_start + length] == suffix[:length]
        assert (
            length == len(suffix)
            or f" {' '.join(suffix[: length + 1])} " not in f" {corpus} "
        )


def test_drops_documents_at_five_percent_overlap_and_ignores_cross_document_matches(
    spark,
):
    rng = Random(3)
    item = generate_text(rng, 13, "south")
    item_parts = item.split(" ", 6)
    rows = [
        (1, f"{generate_text(rng, 247)} {item}"),
        (2, f"{item} {generate_text(rng, 248)}"),
        *make_edge_case_rows(),
    ]
    rows += [(3, " ".join(item_parts[:6])), (4, item_parts[6])]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    clean_docs = decontaminate(docs, create_local_df(spark, [(0, item)], ITEM_COLUMNS))
    assert_same_rows(
        clean_docs.select("doc_id", "text").collect(), (row[:2] for row in rows[1:])
    )
    corpora.assert_conflicting_columns_preserved(clean_docs, docs)
    assert re.findall(
        r"\) (ArrowEvalPython|Exchange)", get_physical_plan(clean_docs)
    ) == ["ArrowEvalPython"]


def test_results_for_duplicate_item_ids_are_independent_of_block_size(spark):
    rng = Random(4)
    texts = [generate_text(rng, 15 + i) for i in range(8)]
    docs = create_documents_from_texts(spark, texts)
    items = create_local_df(spark, [(1, text) for text in texts], ITEM_COLUMNS)
    half_size = sum(map(len, texts)) // 2
    columns_by_search = {
        contamination: ["doc_id", "n_hit", "item_ids"],
        longest_matches: ["item_word", "length"],
    }
    for search, columns in columns_by_search.items():
        assert collect_sorted_rows(
            search(docs, items, block_bytes=half_size), *columns
        ) == collect_sorted_rows(search(docs, items), *columns)


def test_empty_tables(spark):
    empty_items = create_local_df(spark, [], ITEM_COLUMNS)
    single_item = create_local_df(spark, [(0, "a")], ITEM_COLUMNS)
    assert collect_sorted_rows(
        contamination(create_documents_from_texts(spark, ["a b"]), empty_items)
    ) == [(0, 2, 0, False, [], [])]
    assert (
        contamination(create_documents_from_texts(spark, []), single_item).collect()
        == []
    )
    assert (
        longest_matches(
            create_documents_from_texts(spark, ["a b"]), empty_items
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    result = queries.benchmark_contamination(spark, str(data_dir)).collect()
    assert any(row.contaminated for row in result)
    assert_same_rows(
        result, corpora.run_corpus_sql(data_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    )
