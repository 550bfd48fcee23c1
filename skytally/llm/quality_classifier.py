"""A positive-unlabelled (PU) quality classifier, trained only on trusted documents and unlabelled text.

Unlabelled text is a mixture of good (positive) and bad (negative) documents. Given the positive class
`prior`, the loss on negatives can be estimated without any negative examples: it is the loss on the
unlabelled set minus `prior` times the loss on the trusted set. Training minimises this unbiased risk
with the negative-class term clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The prior comes from best-bin estimation over the whole corpus
(Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import iter_slices
from skytally.llm.documents import with_derived_columns, doc_id, text
from skytally.llm.shingles import distinct, hash_shingles, hash_words
from skytally.llm.steps import workspace

# ASCII character classes, one bit flag each. The last flag covers all other bytes: lower-case and non-ASCII letters.
_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#*$%&|<>=_~^@+/\\[]{}`",
)
_BLANK, _CAPITAL, _DIGIT, _PUNCTUATION, _EMPHASIS, _MARKUP, _LETTER = (
    1 << bit for bit in range(7)
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
        or _LETTER
        for byte in range(256)
    ],
    np.uint8,
)

# Pseudocounts added to the word and line denominators, because ratios from short texts are noisy.
_EXTRA_WORDS, _EXTRA_LINES = 4, 4

# A small trusted set generalises poorly, so the estimated negative fraction is shrunk: by half at this sample size.
_SMOOTHING_COUNT = 10

_SCORE_BINS = 1000
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `text_features`, with the positive class prior used to train it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1; higher means the document is more likely to be good."""
        margin = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )
        return 1 / (1 + F.exp(-margin))


def text_features(text_column: Column) -> Column:
    """Compute language-independent features over the whole text: word-class ratios and repetition ratios."""

    def compute_features(content: bytes, word_hashes: np.ndarray) -> list[float]:
        byte_classes = _BYTE_TO_CHAR_CLASS[np.frombuffer(b" " + content, np.uint8)]
        word_classes = np.bitwise_or.reduceat(
            byte_classes, np.flatnonzero(byte_classes == _BLANK)
        )
        is_all_caps = word_classes & (_CAPITAL | _LETTER) == _CAPITAL
        class_masks = [
            is_all_caps,
            *(
                word_classes & flag
                for flag in (_DIGIT, _PUNCTUATION, _EMPHASIS, _MARKUP)
            ),
        ]
        counts = [
            np.count_nonzero(mask)
            for mask in (*class_masks, word_hashes[1:] == word_hashes[:-1])
        ]
        counts += [
            len(ngrams) - len(distinct(ngrams))
            for ngrams in (hash_shingles(word_hashes, n) for n in (2, 3, 5))
        ]
        lines = [line for line in content.split(b"\n") if line.strip()]
        duplicate_line_ratio = (len(lines) - len(set(lines))) / (
            len(lines) + _EXTRA_LINES
        )
        return [
            *(count / (len(word_hashes) + _EXTRA_WORDS) for count in counts),
            duplicate_line_ratio,
        ]

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            contents = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                map(compute_features, contents, hash_words(texts)),
                pa.list_(pa.float64()),
            )

    return features(text_column)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_rows: int = 50_000,
    l2_penalty: float = 1e-5,
) -> QualityModel:
    """Fit a model using the documents whose `doc_id` is in `trusted` as positives and all documents as unlabelled.

    The weights are fitted on at most `max_rows` trusted and `max_rows` unlabelled texts, sampled by hash.
    If `prior` is not given, it is estimated over all texts. Texts are deduplicated so that a heavily
    duplicated page cannot bias the model. Null and duplicate ids in `trusted` have no effect. If there
    are no trusted documents, nothing can be learned and every score is 0.5.
    """
    trusted_ids = trusted.select(
        doc_id().alias("doc_id"), F.lit(True).alias("trusted")
    ).distinct()
    sample_key = F.pmod(F.xxhash64(text()), F.lit(1 << 52)) / (1 << 52)
    featurised = docs.select(
        doc_id().alias("doc_id"),
        sample_key.alias("draw"),
        text_features(text()).alias("features"),
    )
    with workspace(docs.sparkSession) as materialize:
        grouped_by_text = featurised.join(
            materialize(trusted_ids), "doc_id", "left"
        ).groupBy("draw", "features")
        corpus = materialize(grouped_by_text.agg(F.bool_or("trusted").alias("trusted")))
        n_trusted, n_total = corpus.agg(F.count("trusted"), F.count("*")).first()
        if not n_trusted:
            return QualityModel((), 0.0, 0.5 if prior is None else prior)
        positive = _sample_features(corpus.filter("trusted"), n_trusted, max_rows)
        unlabelled = _sample_features(corpus, n_total, max_rows)
        if prior is None:
            # With a prior of 0.5, the objective just separates trusted from unlabelled text, giving a ranking model.
            prior = _estimate_prior(
                corpus, _minimise_risk(positive, unlabelled, 0.5, l2_penalty)
            )
        return _minimise_risk(positive, unlabelled, prior, l2_penalty)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, computed from the text only, and `predicted`: 1 if the score is at least 0.5, else 0.

    A null or empty text is scored as having no quality defects. Duplicate rows get identical scores.
    """
    scored = with_derived_columns(
        docs, text_features(text()), lambda features: {"score": model.score(features)}
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, without adding columns."""
    return docs.filter(model.score(text_features(text())) >= 0.5)


def _sample_features(df: DataFrame, row_count: int, max_rows: int) -> np.ndarray:
    """Collect the features of the `max_rows` rows with the lowest `draw`.

    The prefilter keeps the total data sent by tasks independent of the number of tasks.
    """
    sample = (
        df.filter(F.col("draw") < 2 * max_rows / row_count)
        .orderBy("draw")
        .limit(max_rows)
    )
    features = sample.select("features").toArrow()["features"].combine_chunks()
    return features.flatten().to_numpy().reshape(len(features), -1)


def _estimate_prior(corpus: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the positive class prior by best-bin estimation.

    Above a score threshold that only positives reach, the fraction of the corpus equals `prior` times
    the fraction of the trusted set.
    """
    score_bin = F.floor(ranking_model.score(F.col("features")) * _SCORE_BINS).alias(
        "bin"
    )
    histogram = (
        corpus.groupBy(score_bin).agg(F.count("trusted"), F.count("*")).collect()
    )
    _, cum_trusted, cum_total = np.cumsum(sorted(histogram, reverse=True), axis=0).T
    has_trusted = cum_trusted > 0
    trusted_fraction = cum_trusted[has_trusted] / cum_trusted[-1]
    corpus_fraction = cum_total[has_trusted] / cum_total[-1]
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts[-1]))
        for counts in (cum_trusted, cum_total)
    )
    best_bin = np.argmin((corpus_fraction + error_bound) / trusted_fraction)
    negative_fraction = max(
        1 - corpus_fraction[best_bin] / trusted_fraction[best_bin], 0
    )
    return float(
        1 - negative_fraction * cum_trusted[-1] / (cum_trusted[-1] + _SMOOTHING_COUNT)
    )


def _minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, l2_penalty: float
) -> QualityModel:
    """Minimise the non-negative PU risk by gradient descent, using the sigmoid loss."""
    positive_mean = positive.mean(axis=0)
    x_positive, x_unlabelled = (
        np.column_stack([x - positive_mean, np.ones(len(x))])
        for x in (positive, unlabelled)
    )

    def mean_score_and_grad(
        x: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = 0.5 + 0.5 * np.tanh(x @ weights / 2)
        return scores.mean(), scores * (1 - scores) @ x / len(x)

    def risk_gradient(weights: np.ndarray) -> np.ndarray:
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            mean_score_and_grad(x_positive, weights),
            mean_score_and_grad(x_unlabelled, weights),
        )
        grad = l2_penalty * np.append(weights[:-1], 0) - prior * positive_grad
        negative_risk = unlabelled_score - prior * positive_score
        return (
            grad + unlabelled_grad - prior * positive_grad
            if negative_risk > 0
            else grad
        )

    *weights, bias = _optimise_adam(risk_gradient, x_positive.shape[1])
    return QualityModel(
        tuple(map(float, weights)), float(bias - positive_mean @ weights), prior
    )


def _optimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_params: int,
    learning_rate: float = 0.3,
) -> np.ndarray:
    weights = np.zeros(n_params)
    first_moment = np.zeros(n_params)
    second_moment = np.zeros(n_params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= learning_rate * (1 - step / _TRAINING_STEPS) * direction
    return weights
