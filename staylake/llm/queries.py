"""Entry points that run the corpus operators on a directory of Parquet exports. Each takes `(spark, data_dir)`.

The `*_SQL` constants are DuckDB reference queries for the columns expressible in SQL; the tests compare the results.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (
    context_tree,
    cotraining,
    decontamination,
    extraction,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    toxicity,
    unigrams,
)
from staylake.llm.tables import read_table


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context tree model and a unigram baseline, both trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(7, 2)
    )
    return unigrams.score_with_unigram_baseline(
        docs, context_tree.fit(docs.where(~F.col("held_out")))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a SHA-256 digest of the matched item IDs."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 13) AS size FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT DISTINCT item_id, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run FROM items
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM split, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate repeated across its host or identified by markup."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against its language and source thresholds."""
    return quality_rules.assess_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS run
    FROM split
), repeats AS (
    SELECT doc_id, list_unique(flatten(list([first, first + 1, first + 2])))::BIGINT AS n
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, by co-training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return cotraining.classify(docs, labels.where(~_is_held_out(5, 0))).select(
        "*", _is_held_out(5, 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language using filters trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.detect_languages(
        docs, language.fit(docs.where(~_is_held_out(5, 0)))
    )
    return predictions.select("doc_id", _is_held_out(5, 0), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(~_is_held_out(5, 0))))
    return scores.select("doc_id", _is_held_out(5, 0), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `default_mixture_config`."""
    corpus = mixing.Corpus(read_table(spark, data_dir, "documents"))
    return corpus.usage(default_mixture_config(corpus)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def default_mixture_config(corpus: mixing.Corpus) -> mixing.MixtureConfig:
    """Configure a mixture of 1.5x the corpus size, with source weights cycling 5, 2, 1 and at most two epochs."""
    return mixing.MixtureConfig(
        dict(zip(corpus.sizes, cycle([5, 2, 1]))), scale=1.5, max_epochs=2
    )


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag each group's canonical document."""
    groups = near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows in the held-out fold. A null `doc_id` yields null, which also excludes the row from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")
