"""Text quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. Given the class prior, the
fraction of positives, the negative risk is the loss on the corpus minus the prior-weighted loss on trusted
documents. Training minimises this unbiased risk estimate and keeps it non-negative to prevent overfitting (Kiryo
et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import map_texts, segment_sums, text_bytes
from shopsignal.llm.corpus import deduplicate_by_id, exclude_documents
from shopsignal.llm.expressions import deterministic_uniform
from shopsignal.llm.shingles import Words
from shopsignal.storage import store

MIN_QUALITY_SCORE = 0.3
NEUTRAL_SCORE = 0.5
# Byte classes whose ratios are used as features: uppercase, digits, punctuation, symbols, spaces and line breaks.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n\r",
)
# Pseudocounts added to the ratio denominators so that very short texts do not produce extreme values.
_PRIOR_BYTES = 60
_PRIOR_WORDS = 10
_SCORE_BINS = 200
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.001
_PRIOR_MARGIN = 0.03


def text_features(texts: pa.Array) -> dict[str, pa.Array]:
    """Compute language-independent features from ratios of byte classes, adjacent repeated words and repeated trigrams.

    Features are null for texts with no words.
    """
    data, offsets = text_bytes(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / (np.diff(offsets) + _PRIOR_BYTES)
        for byte_class in _BYTE_CLASSES
    ]

    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    is_repeat = words.hashes == np.roll(words.hashes, 1)
    is_repeat[words.offsets[:-1][word_counts > 0]] = False
    repeated_trigrams = np.maximum(
        word_counts - 2 - [len(trigrams) for trigrams in words.shingle_sets(3)], 0
    )
    repeat_ratios = [
        n / (word_counts + _PRIOR_WORDS)
        for n in (segment_sums(is_repeat, words.offsets), repeated_trigrams)
    ]

    features = np.sqrt(np.column_stack([*byte_ratios, *repeat_ratios])).astype(
        np.float32
    )
    feature_offsets = np.arange(len(texts) + 1) * features.shape[1]
    return {
        "features": pa.ListArray.from_arrays(
            feature_offsets, features.ravel(), mask=pa.array(word_counts == 0)
        )
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_deviation_features(
    features: np.ndarray, centres: np.ndarray, scale: float
) -> np.ndarray:
    deviations = np.tanh((features - centres) / scale)
    return np.column_stack(
        [np.maximum(deviations, 0), np.maximum(-deviations, 0), np.ones(len(features))]
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's positive and negative deviation from its median over trusted texts."""

    centres: np.ndarray
    scale: float
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, trusted: np.ndarray, unlabelled: np.ndarray, prior: float
    ) -> "QualityModel":
        """Fit the model by minimising the non-negative PU risk under logistic loss, using Adam."""
        centres = np.median(trusted, axis=0)
        scale = max(float(unlabelled.std(axis=0).max()), 0.1)
        x_pos = _build_deviation_features(trusted, centres, scale)
        x_unl = _build_deviation_features(unlabelled, centres, scale)
        weights, momentum, variance = np.zeros((3, x_pos.shape[1]))
        for step in range(1, _TRAINING_STEPS + 1):
            pos_logits = x_pos @ weights
            unl_logits = x_unl @ weights
            neg_risk = (
                np.logaddexp(0, unl_logits).mean()
                - prior * np.logaddexp(0, pos_logits).mean()
            )
            neg_grad = _sigmoid(unl_logits) @ x_unl / len(x_unl) - prior * _sigmoid(
                pos_logits
            ) @ x_pos / len(x_pos)
            pos_grad = -prior * _sigmoid(-pos_logits) @ x_pos / len(x_pos)
            grad = pos_grad + neg_grad if neg_risk >= 0 else -neg_grad
            grad[:-1] += _WEIGHT_DECAY * weights[:-1]
            momentum = 0.9 * momentum + 0.1 * grad
            variance = 0.99 * variance + 0.01 * grad**2
            direction = (
                momentum
                / (1 - 0.9**step)
                / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
            )
            weights = (
                weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
            )
        return cls(centres, scale, weights, prior)

    def score(self, features: Column) -> Column:
        weights_above, weights_below = self.weights[:-1].reshape(2, -1).tolist()
        logit = F.lit(float(self.weights[-1]))
        for i, centre in enumerate(self.centres.tolist()):
            deviation = F.tanh((features[i] - centre) / self.scale)
            logit += deviation * F.when(
                features[i] > centre, weights_above[i]
            ).otherwise(-weights_below[i])
        return 1 / (1 + F.exp(-logit))


def _sample_features(df: DataFrame, sample_size: int) -> np.ndarray:
    """Collect the features of up to ``sample_size`` rows, sampled and ordered deterministically by hash."""
    hashed_df = df.select(
        "features",
        deterministic_uniform(F.col("doc_id"), F.col("features")).alias("lot"),
    )
    candidates_df = hashed_df.filter(F.col("lot") * df.count() <= 2 * sample_size + 20)
    return np.array(
        candidates_df.orderBy("lot")
        .limit(sample_size)
        .toArrow()["features"]
        .to_numpy()
        .tolist(),
        np.float64,
    )


def estimate_prior(df: DataFrame, score: Column) -> float:
    """Estimate the fraction of positives in ``df`` from a histogram of any score that ranks positives higher.

    Above a threshold that excludes all negatives, the corpus fraction divided by the trusted fraction equals the
    prior. The chosen threshold minimises the upper confidence bound on that ratio (Garg et al., "Mixture Proportion
    Estimation and PU Learning", NeurIPS 2021). Too high a prior stops training early, so the estimate is biased low.
    """
    histogram = (
        df.groupBy(F.floor(score * _SCORE_BINS))
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )
    n_corpus, n_trusted = np.cumsum(
        [row[1:] for row in sorted(histogram, reverse=True)], axis=0
    ).T
    corpus_frac = (n_corpus / n_corpus[-1])[n_trusted > 0]
    trusted_frac = (n_trusted / n_trusted[-1])[n_trusted > 0]
    error = 1 / math.sqrt(n_trusted[-1])
    best_index = np.argmin((corpus_frac + 2 * error) / trusted_frac)
    return float(
        np.clip(corpus_frac[best_index] / trusted_frac[best_index] - error / 2, 0.1, 1)
        - _PRIOR_MARGIN
    )


def fit_quality_model(
    features_df: DataFrame, trusted_df: DataFrame, sample_rows: int
) -> QualityModel | None:
    """Fit a model on the materialized ``features_df``, estimating the class prior from all rows.

    Return None if no trusted document has features.
    """
    flags_df = trusted_df.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    training_df = store(
        features_df.filter(F.col("features").isNotNull()).join(
            flags_df, "doc_id", "left"
        )
    )
    positives = _sample_features(training_df.filter("trusted"), sample_rows)
    if len(positives) == 0:
        return None
    unlabelled = _sample_features(training_df, sample_rows)
    ranker = QualityModel.fit(positives, unlabelled, prior=0.1)
    return QualityModel.fit(
        positives,
        unlabelled,
        estimate_prior(training_df, ranker.score(F.col("features"))),
    )


def score_quality(
    documents: DataFrame, trusted_df: DataFrame, sample_rows: int = 20_000
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that a text resembles the documents listed in ``trusted_df``.

    The model is fitted on up to ``sample_rows`` rows each of trusted and unlabelled data. Scores depend only on the
    text, and every row is scored, including rows with null or duplicate ids. Texts with no words score 0. If there
    is no trusted text to train on, all other texts score 0.5.
    """
    features_df = store(map_texts(documents, text_features, "features array<float>"))
    model = fit_quality_model(features_df, trusted_df, sample_rows)
    score = model.score(F.col("features")) if model else F.lit(NEUTRAL_SCORE)
    return features_df.select(
        "doc_id",
        F.when(F.col("features").isNull(), 0.0).otherwise(score).alias("score"),
    )


def drop_low_quality(
    documents: DataFrame, trusted_df: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Drop documents scoring below ``min_score``, keeping all columns and one row per id (see ``deduplicate_by_id``)."""
    documents = deduplicate_by_id(documents)
    return exclude_documents(
        documents,
        score_quality(documents, trusted_df).filter(F.col("score") < min_score),
    )
