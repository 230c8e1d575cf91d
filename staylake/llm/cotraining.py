"""Semi-supervised document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses the content view: character classes, word lengths and word repetition. The other uses only the
metadata view: source, language, length and line layout. In each round both score every unlabelled document, and
each one's most confident predictions become pseudo-labels for the other. Both are then calibrated on held-out
labels and combined.

The corpus is scanned once to build a narrow feature table. Only bounded samples of it are collected to the driver.
"""

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    to_list_array,
    to_struct_array,
    run_start_mask,
    offsets_to_segment_ids,
    segment_sums,
    mix64,
)
from staylake.llm.frames import sample_at_most
from staylake.llm.logistic import LinearModel, to_feature_matrix, probability
from staylake.llm.text import (
    CHUNK_ROWS,
    Words,
    byte_class,
    make_text_udf,
    to_utf8_bytes,
)
from staylake.operators.joins import lookup
from staylake.operators.sizing import materialize

# Byte categories counted by the content view. All other bytes share one extra category.
BYTE_CATEGORIES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    *string.punctuation,
]
CATEGORY_BY_BYTE = np.array(
    [
        sum(n for n, chars in enumerate(BYTE_CATEGORIES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
NON_NEWLINE = byte_class(rb"[^\n]")
LENGTH_BINS = 14
SOURCE_BINS, LANGUAGE_BINS = 48, 16
VIEW_DIMENSIONS = {
    "content": len(BYTE_CATEGORIES) + 1 + LENGTH_BINS + 3,
    "metadata": LENGTH_BINS + 4 + SOURCE_BINS + LANGUAGE_BINS,
}
# Every nth labelled row is held out for calibration.
CALIBRATION_STRIDE = 4
# Relative bin width of the margin histogram, which keeps it to a few thousand bins regardless of corpus size.
MARGIN_BIN_WIDTH = 0.002


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. Up to `max_labelled` labelled rows are sampled by a hash of their id.

    In each of the `exchanges` rounds, a view's pseudo-label quota grows by `growth` times the labelled row count,
    preserving the class proportions. A pseudo-label requires a predicted probability of at least `confidence`.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    growth: float = 0.25
    confidence: float = 0.9
    ridge: float = 0.02


@dataclass(frozen=True)
class CoTrainedModel:
    """The calibrated per-view classifiers, the combined model, and the number of pseudo-labels each view `received`."""

    views: dict[str, LinearModel]
    combined: LinearModel
    received: dict[str, int]


def classify(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Run `features`, `fit` and `score` in one call."""
    features_df = materialize(features(docs))
    return score(features_df, fit(features_df, labels, config))


def features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `content` and `metadata` feature vectors, computed from `text`, `lang` and `source`.

    A null text is treated as empty. A null language or source is hashed like any other value.
    """

    def hash_encode(col_name: str, num_bins: int) -> Column:
        bucket = F.pmod(F.hash(col_name), F.lit(num_bins))
        return F.array_insert(
            F.array_repeat(F.lit(0.0), num_bins - 1), bucket + 1, F.lit(1.0)
        ).cast("array<float>")

    text_features = make_text_udf(
        _extract_text_features, "content array<float>, layout array<float>"
    )("text")
    metadata = F.concat(
        "measured.layout",
        hash_encode("source", SOURCE_BINS),
        hash_encode("lang", LANGUAGE_BINS),
    )
    return docs.select(
        "doc_id", "lang", "source", text_features.alias("measured")
    ).select("doc_id", "measured.content", metadata.alias("metadata"))


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> CoTrainedModel:
    """Co-train on the materialized output of `features`. `labels` has `doc_id` and `quality` (1 = good, 0 = bad).

    Null labels are ignored, and conflicting labels resolve to the minimum. With no labels, every score is 0.5.
    """
    deduped_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .dropna()
    )
    joined_df = materialize(
        lookup(features_df, deduped_labels, "doc_id").select(
            "doc_id", *VIEW_DIMENSIONS, "label"
        )
    )
    labelled = (
        sample_at_most(joined_df.where(F.isnotnull("label")), config.max_labelled)
        .drop("doc_id")
        .toArrow()
    )
    calibration_mask = (
        np.arange(len(labelled)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    )
    seed_set = labelled.filter(~calibration_mask)
    class_counts = np.bincount(labelled["label"].to_numpy(), minlength=2)

    def fit_views(train_sets: dict[str, pa.Table]) -> dict[str, LinearModel]:
        return {
            view: LinearModel.fit(
                *_to_training_arrays(train_sets[view], view), config.ridge
            )
            for view in VIEW_DIMENSIONS
        }

    train_sets = dict.fromkeys(VIEW_DIMENSIONS, seed_set)
    models = fit_views(train_sets)
    for round_num in range(1, config.exchanges + 1):
        # Reselect all pseudo-labels in each round so that early mistakes can be corrected.
        quotas = (round_num * config.growth * class_counts).astype(int).tolist()
        pseudo_labels = _select_pseudo_labels(
            joined_df.where(F.isnull("label")), models, quotas, config.confidence
        ).toArrow()
        for view in VIEW_DIMENSIONS:
            teacher_rows = pseudo_labels.filter(
                pc.not_equal(pseudo_labels["teacher"], view)
            ).select(seed_set.column_names)
            train_sets[view] = pa.concat_tables(
                [seed_set, teacher_rows.cast(seed_set.schema)]
            )
        models = fit_views(train_sets)
    pseudo_label_counts = {
        view: len(train_sets[view]) - len(seed_set) for view in VIEW_DIMENSIONS
    }
    return CoTrainedModel(
        *_calibrate_views(models, labelled.filter(calibration_mask)),
        pseudo_label_counts,
    )


def score(features_df: DataFrame, model: CoTrainedModel) -> DataFrame:
    """Return `doc_id`, `score` (probability of good quality), `kept` and per-view scores for each feature row.

    `kept` is true when `score` is at least 0.5.
    """
    logits_df = features_df.select(
        "doc_id",
        *(clf.odds_column(view).alias(view) for view, clf in model.views.items()),
    )
    scored_df = logits_df.withColumn(
        "score", probability(model.combined.odds_column(F.array(*model.views)))
    )
    view_scores = (
        probability(F.col(view)).alias(f"{view}_score") for view in model.views
    )
    return scored_df.select(
        "doc_id", "score", (F.col("score") >= 0.5).alias("kept"), *view_scores
    )


def _to_training_arrays(table: pa.Table, view: str) -> tuple[np.ndarray, np.ndarray]:
    return (
        to_feature_matrix(table[view], VIEW_DIMENSIONS[view]),
        table["label"].to_numpy(),
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, LinearModel],
    quotas: list[int],
    min_confidence: float,
) -> DataFrame:
    """Select the most confident predictions across all unlabelled rows for each view (`teacher`) and `label`.

    A histogram of the margins first determines the cutoff for each quota. Only documents at or above the cutoff are
    ranked, since otherwise every task would send a full quota of rows to a single task.
    """
    logits_df = unlabelled_df.select(
        F.posexplode(F.array(*(clf.odds_column(view) for view, clf in models.items())))
    )
    margins_df = logits_df.toDF("view", "odds").select(
        "view", F.posexplode(F.array(-F.col("odds"), "odds"))
    )
    histogram = (
        margins_df.toDF("view", "label", "margin")
        .groupBy("view", "label", _margin_bin().alias("bin"))
        .count()
    )
    margin_window = Window.partitionBy("view", "label").orderBy(F.desc("bin"))
    cutoffs_df = (
        histogram.withColumn(
            "ahead", F.sum("count").over(margin_window) - F.col("count")
        )
        .where(F.col("ahead") < F.lit(quotas)[F.col("label")])
        .groupBy("view", "label")
        .agg(F.min("bin"))
    )
    cutoffs = {
        (list(models)[view_idx], label): min_bin
        for view_idx, label, min_bin in cutoffs_df.collect()
    }

    def select_most_confident(view: str, label: int) -> DataFrame:
        margin = (2 * label - 1) * models[view].odds_column(view)
        candidates_df = unlabelled_df.withColumn("margin", margin).where(
            _margin_bin() >= F.lit(cutoffs.get((view, label)))
        )
        ranked_df = candidates_df.orderBy(F.desc("margin"), "doc_id").limit(
            quotas[label]
        )
        confident_df = ranked_df.where(probability(F.col("margin")) >= min_confidence)
        return confident_df.select(
            *VIEW_DIMENSIONS, F.lit(label).alias("label"), F.lit(view).alias("teacher")
        )

    return reduce(
        DataFrame.union,
        (select_most_confident(view, label) for view in models for label in (0, 1)),
    )


def _margin_bin() -> Column:
    return F.floor(F.signum("margin") * F.log1p(F.abs("margin")) / MARGIN_BIN_WIDTH)


def _calibrate_views(
    models: dict[str, LinearModel], holdout: pa.Table
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Platt-scale each view, then fit the combined model. With few rows, it stays close to a simple average."""
    calibrated, logits = {}, []
    for view, clf in models.items():
        feature_matrix, labels = _to_training_arrays(holdout, view)
        scaler = LinearModel.fit(
            clf.odds(feature_matrix)[:, None],
            labels,
            prior=LinearModel(np.ones(1), 0.0),
        )
        calibrated[view] = LinearModel(
            scaler.weights * clf.weights,
            float(scaler.weights[0] * clf.bias + scaler.bias),
        )
        logits.append(calibrated[view].odds(feature_matrix))
    return calibrated, LinearModel.fit(
        np.column_stack(logits), labels, prior=LinearModel(np.full(2, 0.5), 0.0)
    )


def _extract_text_features(texts: pa.StringArray) -> pa.StructArray:
    data, offsets = to_utf8_bytes(texts)
    words = Words.of(texts)
    lines = Words.of(texts, NON_NEWLINE)
    hashes = words.hashes()
    line_lengths = lines.ends - lines.starts
    prev_hashes = np.where(
        run_start_mask(offsets_to_segment_ids(words.bounds)), 0, np.roll(hashes, 1)
    )
    content = [
        _sqrt_histograms(
            CATEGORY_BY_BYTE.take(data), offsets, len(BYTE_CATEGORIES) + 1
        ),
        _sqrt_histograms(words.ends - words.starts - 1, words.bounds, LENGTH_BINS),
        _duplicate_ratio(hashes, words.bounds),
        _duplicate_ratio(hashes + mix64(prev_hashes), words.bounds),
        segment_sums(hashes == prev_hashes, words.bounds) / np.maximum(words.counts, 1),
    ]
    layout = [
        _sqrt_histograms(np.frexp(line_lengths)[1] - 1, lines.bounds, LENGTH_BINS),
        _duplicate_ratio(mix64(line_lengths), lines.bounds),
        *(np.log1p(sizes) for sizes in (np.diff(offsets), words.counts, lines.counts)),
    ]
    matrices = {"content": np.column_stack(content), "layout": np.column_stack(layout)}
    row_idx = np.arange(len(texts) + 1)
    return to_struct_array(
        **{
            name: to_list_array(m.ravel().astype(np.float32), row_idx * m.shape[1])
            for name, m in matrices.items()
        }
    )


def _sqrt_histograms(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the square root of each text's normalized histogram. Larger values are clipped to the last bin."""
    flat_indices = num_bins * offsets_to_segment_ids(offsets) + np.minimum(
        values, num_bins - 1
    )
    counts = np.bincount(flat_indices, minlength=num_bins * (len(offsets) - 1)).reshape(
        -1, num_bins
    )
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    text_id_bits = CHUNK_ROWS.bit_length()
    sorted_keys = np.sort(
        offsets_to_segment_ids(offsets).astype(np.uint64) << 64 - text_id_bits
        | hashes >> text_id_bits
    )
    return segment_sums(~run_start_mask(sorted_keys), offsets) / np.maximum(
        np.diff(offsets), 1
    )
