"""Quality rules whose thresholds adapt to each language and source. Only built-in Spark functions are used.

Each signal's distribution is summarized per language and source in a DDSketch (Masson et al., 2019), a histogram
with geometrically growing bucket widths. Sketches merge across tasks, sources or days by adding counts, and give
the same quantiles in any merge order. Thresholds are Tukey fences around the quartiles, so a clean source loses
no documents, whereas a fixed percentile cutoff would always drop some.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.frames import wrap_with_key, hint_shuffle_hash, row_key
from staylake.llm.text import WORD_PATTERN
from staylake.operators.joins import lookup
from staylake.operators.sizing import materialize

# Maximum relative error of a quantile estimate. Values below MIN_SKETCH_VALUE are clamped to it.
RELATIVE_ERROR = 0.01
MIN_SKETCH_VALUE = 1e-4
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. `min_spread` is a floor on the interquartile range, as the quartiles are often equal."""

    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the denominator is 0."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.75, two_sided=True),
    "symbols": QualitySignal("n_symbols", "word_chars", 0.01),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.06),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """Settings for the global base rules and the adaptive thresholds.

    Each threshold is `fence` interquartile ranges beyond a quartile. A (language, source) group with fewer than
    `min_group` documents falls back to its language's thresholds, and a language with fewer than `min_group`
    documents falls back to the corpus-wide thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, the metrics from `measure`, `broken_rules` and `kept` for each input row.

    A document is kept unless it fails a base rule or has a signal outside its thresholds, which are inclusive.
    A null `lang` or `source` forms its own group. Duplicate rows are each counted and get the same result.
    """
    return _measure_and_assess(docs, rules).select("key.doc_id", "*").drop("key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged and including duplicates."""
    rejected_keys = (
        _measure_and_assess(docs, rules).where(~F.col("kept")).select("key").distinct()
    )
    return (
        wrap_with_key(docs, _document_key())
        .join(hint_shuffle_hash(rejected_keys), "key", "left_anti")
        .select("row.*")
    )


def measure(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `key`, `lang`, `source`, full-text metrics and `base_failed`. Null text is treated as empty.

    `word_chars` counts code points in words, and `n_lines` counts lines with at least one word. `n_dup_lines` counts
    those that duplicate an earlier line. `n_repeat_words` counts words in trigrams that occur more than once.
    """
    text = F.coalesce("text", F.lit(""))
    metrics = docs.select(
        _document_key().alias("key"),
        "lang",
        "source",
        _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_counts).alias(
            "words"
        ),
        _let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            _line_counts,
        ).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select("key", "lang", "source", "words.*", "lines.*", "n_symbols", "n_capitals")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def sketch(metrics: DataFrame) -> DataFrame:
    """Return the count `n` per `lang`, `source`, `signal` and `bucket` for documents that pass the base rules.

    Sketches can be merged by taking the union of their DataFrames.
    """
    values = F.create_map(
        *(
            part
            for name, signal in SIGNALS.items()
            for part in (F.lit(name), signal.value)
        )
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(MIN_SKETCH_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    )
    return (
        metrics.where(~F.col("base_failed"))
        .select("lang", "source", F.explode(values).alias("signal", "value"))
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Compute `q1`, `q3` and the `documents` count per `signal` and `scope` (language and source, language, or all)."""
    merged = (
        sketches.select(F.explode(_scopes()).alias("scope"), "signal", "bucket", "n")
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    # Window partitions stay small: a sketch has a few hundred buckets regardless of the document count.
    window = Window.partitionBy("scope", "signal")
    cumulative = merged.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket")),
            "documents": F.sum("n").over(window),
        }
    )

    def quantile(fraction: float) -> Column:
        bucket = F.min(
            F.when(F.col("reached") >= fraction * F.col("documents"), F.col("bucket"))
        )
        return (
            2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), bucket) / (BUCKET_GROWTH_FACTOR + 1)
        )

    return cumulative.groupBy("scope", "signal", "documents").agg(
        quantile(0.25).alias("q1"), quantile(0.75).alias("q3")
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute a `fences` map from each signal to its `low` and `high` thresholds, per `lang` and `source`."""
    scopes = (
        sketches.select("lang", "source")
        .distinct()
        .select("*", F.posexplode(_scopes()).alias("width", "scope"))
    )
    quartiles = compute_quartiles(sketches).where(
        (F.col("documents") >= rules.min_group) | (F.size("scope") == 0)
    )
    min_spread = F.create_map(
        *(
            F.lit(part)
            for name, signal in SIGNALS.items()
            for part in (name, signal.min_spread)
        )
    )
    margin = rules.fence * F.greatest(
        F.col("q3") - F.col("q1"), min_spread[F.col("signal")]
    )
    bounds = F.struct(
        (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high")
    )
    by_scope = quartiles.groupBy("scope").agg(
        F.collect_list(F.struct("signal", bounds)).alias("fences")
    )
    most_specific = F.map_from_entries(F.min_by("fences", "width"))
    return (
        scopes.join(by_scope, "scope")
        .groupBy("lang", "source")
        .agg(most_specific.alias("fences"))
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join the output of `compute_thresholds` and add `broken_rules` and `kept`.

    Groups without thresholds are checked against the base rules only.
    """
    join_key = F.to_json(F.array("lang", "source")).alias("group")
    joined = lookup(
        metrics.select("*", join_key), thresholds.select(join_key, "fences"), "group"
    )

    def is_violated(name: str, signal: QualitySignal) -> Column:
        bounds = F.col("fences")[name]
        too_high = signal.value > bounds["high"]
        return (
            too_high | (signal.value < bounds["low"]) if signal.two_sided else too_high
        )

    violations = F.array_compact(
        F.array(*(F.when(is_violated(*rule), rule[0]) for rule in SIGNALS.items()))
    )
    results = joined.select(*metrics.columns, violations.alias("broken_rules"))
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def _measure_and_assess(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(measure(docs, rules))
    return apply_thresholds(
        metrics, materialize(compute_thresholds(sketch(metrics), rules))
    )


def _document_key() -> Column:
    return row_key("text", "lang", "source")


def _scopes() -> Column:
    """Return the aggregation scopes that a row contributes to, most specific first."""
    return F.array(F.array("lang", "source"), F.array("lang"), F.array())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. Inlined in a lambda, it would run once per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _long_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _line_counts(lines: Column) -> Column:
    return _long_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _word_counts(words: Column) -> Column:
    n_repeated = F.when(F.size(words) > 3, _count_repeated_words(words)).otherwise(0)
    return _long_struct(
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_repeat_words=n_repeated,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as packed (hash, position) integers, so only the few with equal hashes are compared as text.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def to_trigram_struct(position: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *trigram_at(position)).alias("run"), position.alias("at")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.shiftleft(F.hash(*trigram_at(i)).cast("long"), 32) + i,
    )
    candidates = _elements_with_duplicate_key(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    trigrams = F.transform(
        candidates,
        lambda packed: to_trigram_struct(packed.bitwiseAND(2**31 - 1).cast("int")),
    )
    repeated = _elements_with_duplicate_key(trigrams, lambda x: x["run"])
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeated, lambda x: F.sequence(x["at"], x["at"] + 2)))
        )
    )


def _elements_with_duplicate_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by their key first."""

    def keep_duplicates(sorted_array: Column) -> Column:
        def is_duplicate(element: Column, i: Column) -> Column:
            return (key(element) == key(F.get(sorted_array, i + 1))) | (
                key(element) == key(F.get(sorted_array, i - 1))
            )

        return F.filter(sorted_array, is_duplicate)

    return _let(F.sort_array(elements), keep_duplicates)
