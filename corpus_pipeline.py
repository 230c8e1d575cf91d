"""Five-stage pipeline that turns raw documents into a training mix. Part of the `staylake.llm` subpackage.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the export directory, and processes the full output of
the previous stage. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from staylake.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality_rules,
)
from staylake.llm.queries import default_mixture_config
from staylake.llm.tables import read_table
from staylake.operators.sizing import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the corpus languages."""
    return language.filter_by_language_score(docs, language.fit(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_duplicates.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight and assign the documents to shuffled shards."""
    corpus = mixing.Corpus(docs)
    return corpus.mix(default_mixture_config(corpus))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
