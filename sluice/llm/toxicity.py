"""Score toxicity by comparing a toxic and a non-toxic language model.

Each text is scored by the per-token log-likelihood ratio of the two models. Platt scaling, fitted
on held-out labelled texts, converts that ratio to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, pmod, xxhash64

from sluice.llm.arrays import split_text_batch
from sluice.llm.frames import restore, set_aside, valid_text
from sluice.llm.kneser_ney import (
    BATCH_BYTES,
    BigramModelPair,
    Smoothing,
    count_bigrams,
    fit_models,
)
from sluice.plans.scratch import materialize

MAX_DOCUMENTS_PER_CLASS = 10_000

# Pseudocount added to each text's length so one unusual word cannot dominate a short text's score.
_PRIOR_TOKENS = 50
_CALIBRATION_FOLDS = 4

RESULT_COLUMNS = ("ordinary_log_likelihood", "toxic_log_likelihood", "score")


@dataclass(frozen=True)
class Classifier:
    """Two language models and the coefficients that map their margin to toxicity log odds."""

    models: BigramModelPair
    slope: float
    intercept: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = MAX_DOCUMENTS_PER_CLASS,
    smoothing: Smoothing = Smoothing(),
) -> Classifier:
    """Train on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Up to ``max_documents_per_class`` ids per class are sampled by hash. Labels with a null id or
    value are ignored. Texts are deduplicated, and an id or text with conflicting labels is treated
    as toxic. With fewer than two classes, all texts get the same score.
    """
    deduped = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    shuffled = deduped.withColumn("toxic", col("toxic").cast("int")).orderBy(
        xxhash64("doc_id")
    )
    classes = (
        shuffled.where(f"toxic = {label}").limit(max_documents_per_class)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", valid_text().alias("text"))
        .join(broadcast(reduce(DataFrame.union, classes)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    is_holdout = pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0
    samples = materialize(
        texts.withColumn("group", col("toxic") + 2 * is_holdout.cast("int"))
    )
    counts = materialize(count_bigrams(samples, groups=4))

    train_models = fit_models(counts.drop("n2", "n3").where("n0 + n1 > 0"), smoothing)
    holdout = _with_likelihoods(samples.where("group >= 2"), train_models).select(
        "margin", "toxic"
    )
    holdout = holdout.limit(2 * max_documents_per_class).toArrow().sort_by("margin")
    slope, intercept = _fit_logistic(
        holdout["margin"].to_numpy(), holdout["toxic"].to_numpy()
    )
    total_counts = counts.selectExpr(
        "context", "token", "n0 + n2 AS n0", "n1 + n3 AS n1"
    )
    return Classifier(fit_models(total_counts, smoothing), slope, intercept)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add each model's per-token log-likelihood and a toxicity ``score`` for the full ``text``.

    The score, from 0 to 1, estimates the probability that the text is toxic. It depends only on the
    text, so duplicate rows get the same score. Null text is scored as empty text, using only the
    end-of-text token. Other columns are preserved unless their names are in ``RESULT_COLUMNS``.
    """
    log_odds = classifier.slope * col("margin") + classifier.intercept
    likelihoods = _with_likelihoods(set_aside(docs, "text"), classifier.models)
    return restore(
        likelihoods.withColumn("score", 1 / (1 + exp(-log_odds))), docs, *RESULT_COLUMNS
    )


def _with_likelihoods(df: DataFrame, models: BigramModelPair) -> DataFrame:
    @arrow_udf("ordinary double, toxic double, tokens bigint")
    def log_likelihoods_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in split_text_batch(batch, BATCH_BYTES):
                sums = models.log_likelihoods(texts)
                yield pa.StructArray.from_arrays(sums, ["ordinary", "toxic", "tokens"])

    return df.withColumn("sums", log_likelihoods_udf(valid_text())).selectExpr(
        "*",
        "sums.ordinary / sums.tokens AS ordinary_log_likelihood",
        "sums.toxic / sums.tokens AS toxic_log_likelihood",
        f"(sums.toxic - sums.ordinary) / (sums.tokens + {_PRIOR_TOKENS}) AS margin",
    )


def _fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method and return the slope and intercept.

    Label smoothing prevents divergence on perfectly separable data.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    prior = float(np.log((positives + 1) / (negatives + 1)))
    if not positives or not negatives or np.ptp(margins) < 1e-9:
        return float(_PRIOR_TOKENS), prior
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.stack([margins, np.ones(len(margins))], axis=1)

    def loss(coef: np.ndarray) -> float:
        return (np.logaddexp(0, features @ coef) - targets * (features @ coef)).sum()

    coef = np.array([0, prior])
    for _ in range(100):
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probs))[0]
        coef = min(
            (coef + step * size for size in (0, 1, 1 / 4, 1 / 16, 1 / 64)), key=loss
        )
    return (
        (float(coef[0]), float(coef[1]))
        if coef[0] > 0
        else (float(_PRIOR_TOKENS), prior)
    )
