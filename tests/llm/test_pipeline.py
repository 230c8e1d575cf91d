"""End-to-end tests for the corpus pipeline. The low-quality texts are synthetic."""

from collections import Counter
from random import Random

import corpus_pipeline
from staylake.operators.sizing import materialize
from staylake.session import create_local_df
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def export(spark, data_dir, rows: list[tuple], benchmark_texts: list[str]) -> str:
    corpora.with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_local_df(
        spark, enumerate(benchmark_texts), {"item_id": "long", "text": "string"}
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 30)
    clean_rows = [
        (i, generate_text(rng, 100, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["north", "south"] * 40)
    ]
    bad_rows = [
        (-1, "12345 67890 " * 50, "north", "s0"),
        (-2, generate_text(rng, 100).replace(" ", "### "), "north", "s0"),
        (500, clean_rows[0][1] + " and more", "north", "s1"),
        (-4, f"{generate_text(rng, 100)} {benchmark_text}", "north", "s0"),
    ]
    data_dir = export(
        spark,
        tmp_path,
        [*clean_rows, *bad_rows, *make_edge_case_rows()[:-2]],
        [benchmark_text],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_by_stage[name] = Counter(row.doc_id for row in dropped_df.collect())
    assert dropped_by_stage == {
        "language_id": Counter([-1, 1000, 1001, 1002, None]),
        "quality_rules": Counter([-2]),
        "near_dedup": Counter([500, 1003]),
        "decontamination": Counter([-4]),
    }
    mix_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    corpora.assert_conflicting_columns_preserved(mix_df, docs_df)
    assert abs(mix_df.count() - 1.5 * docs_df.count()) <= 3


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, export(spark, tmp_path, [], [])).collect() == []
