"""Toxicity scoring by the likelihood ratio between language models of toxic and ordinary texts.

Spark counts bigrams in a bounded sample of each class, and the counts are used to fit two
Kneser-Ney models. A text's margin is the per-word difference between their log-likelihoods.
Out-of-fold margins of the training texts are used to calibrate margins into probabilities.
Scoring takes a single scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, tanh, when

from perkwise.llm.kneser_ney import ClassModels, Tokens
from perkwise.llm.texts import chunks, make_text_udf
from perkwise.llm.training import sigmoid, sample_training_texts
from perkwise.workspace import materialize

NUM_FOLDS = 3
# Added to each text's word count so that a single word cannot dominate a very short text's score.
LENGTH_SMOOTHING_WORDS = 25
# Margins are soft-clipped at this value so that outliers cannot flatten the calibration curve.
SIGNIFICANT_MARGIN = 0.03
# Gaussian calibration prior: the mean slope (log-odds per unit of margin), its standard deviation,
# and the standard deviation of the zero-mean intercept.
PRIOR_SLOPE = 150.0
SLOPE_DEVIATION = 50.0
INTERCEPT_DEVIATION = 5.0
MIN_SLOPE = 1.0
CALIBRATION_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and a linear map from their soft-clipped margin to toxicity log-odds."""

    models: ClassModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, bytes_per_class: int = 2**22
    ) -> ToxicityModel:
        """Fit the model on the texts labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Up to `bytes_per_class` of distinct texts are sampled per class, while the class prior is
        estimated from all labels. Null and other labels are ignored, and a text with both labels
        counts in both classes. If either class has no texts, scores fall back to the prior.
        """
        labels = labels.where("int(toxic) IN (0, 1)").selectExpr(
            "doc_id", "int(toxic) AS toxic"
        )
        prior_odds = labels.selectExpr(
            "(count_if(toxic = 1) + 0.1D) / (count_if(toxic = 0) + 1)"
        )
        sample = sample_training_texts(docs, "toxic", bytes_per_class, labels)
        sample = sample.withColumn("fold", pmod(F.hash("text"), NUM_FOLDS))
        counts = materialize(_count_continuations(sample))
        margins = pa.concat_tables(
            _compute_out_of_fold_margins(sample, counts, fold)
            for fold in range(NUM_FOLDS)
        )
        slope, intercept = _calibrate(
            *(x.to_numpy() for x in margins.sort_by("margin").columns)
        )
        return cls(
            _fit_class_models(counts),
            slope,
            intercept + math.log(prior_odds.first()[0]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs` independently on its full text; other columns are ignored.

        Returns `doc_id`, `n_words`, `ordinary_log_likelihood`, `toxic_log_likelihood`, the
        per-word `margin`, and `score`, the probability that the text is toxic. A text that is null
        or has no words scores 0.
        """
        scored = _with_margins(docs.select("doc_id", "text"), self.models).drop("text")
        clipped_margin = SIGNIFICANT_MARGIN * tanh(col("margin") / SIGNIFICANT_MARGIN)
        probability = 0.5 + 0.5 * tanh(
            (self.slope * clipped_margin + self.intercept) / 2
        )
        return scored.withColumn(
            "score", when(col("n_words") > 0, probability).otherwise(0.0)
        )


def _count_continuations(sample: DataFrame) -> DataFrame:
    """Count the distinct words preceding each (`context`, `word`) bigram, per `label` and `fold`.

    A trigram that occurs in multiple folds is assigned to fold -1, which is never held out.
    """

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in chunks(batch["text"]):
                tokens = Tokens.of(texts)
                row_indices = row_offset + np.repeat(
                    np.arange(len(texts)), np.diff(tokens.offsets)
                )
                contexts = tokens.earlier(tokens.words)
                hashes = tokens.earlier(contexts), contexts, tokens.words, tokens.stems
                metadata = batch.select(["label", "fold"]).take(row_indices).columns
                yield pa.record_batch(
                    [*metadata, *(x.astype(np.int32) for x in hashes)], names
                )
                row_offset += len(texts)

    names = ["label", "fold", "opening", "context", "word", "stem"]
    partitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism, "text"
    )
    trigrams = partitioned.mapInArrow(
        extract_trigrams, ", ".join(f"{name} int" for name in names)
    )
    fold = expr("if(min(fold) = max(fold), min(fold), -1) AS fold")
    distinct_trigrams = trigrams.groupBy("label", *names[2:]).agg(fold)
    return distinct_trigrams.groupBy("label", "fold", *names[3:]).count()


def _fit_class_models(counts: DataFrame) -> ClassModels:
    """Fit both class models on the driver; `counts` has fewer rows than the sample has words."""
    class_sums = [expr(f"int(sum(if(label = {c}, count, 0)))") for c in (0, 1)]
    bigrams = counts.groupBy("context", "word", "stem").agg(*class_sums).toArrow()
    bigrams = bigrams.sort_by(
        [("context", "ascending"), ("word", "ascending"), ("stem", "ascending")]
    )
    contexts, words, stems, *class_counts = (
        column.to_numpy() for column in bigrams.columns
    )
    # A hash collision can give one word hash two stems; deduplicate by keeping the first.
    is_first = np.diff((contexts.astype(np.int64) << 32) + words, prepend=-1) != 0
    count_matrix = np.column_stack(class_counts)[is_first]
    return ClassModels.estimate(
        contexts[is_first], words[is_first], stems[is_first], count_matrix
    )


def _compute_out_of_fold_margins(
    sample: DataFrame, counts: DataFrame, fold: int
) -> pa.Table:
    """Return `margin` and `label` for each text in `fold`, using models fit on the other folds."""
    models = _fit_class_models(counts.where(col("fold") != fold))
    scored = _with_margins(sample.where(col("fold") == fold), models)
    return scored.select("margin", "label").toArrow()


def _with_margins(df: DataFrame, models: ClassModels) -> DataFrame:
    scored = df.withColumn("fit", _compute_likelihoods(models)).select(
        *df.columns, "fit.*"
    )
    log_ratio = col("toxic_log_likelihood") - col("ordinary_log_likelihood")
    return scored.withColumn(
        "margin", log_ratio / (col("n_words") + LENGTH_SMOOTHING_WORDS)
    )


def _compute_likelihoods(models: ClassModels) -> Column:
    names = ["n_words", "ordinary_log_likelihood", "toxic_log_likelihood"]

    def score_texts(texts: list[bytes]) -> pa.Array:
        tokens = Tokens.of(texts)
        columns = [np.diff(tokens.offsets), *models.log_likelihoods(tokens).T]
        return pa.StructArray.from_arrays(columns, names)

    return make_text_udf(
        score_texts, "struct<{}: bigint, {}: double, {}: double>".format(*names)
    )("text")


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a class-balanced logistic regression and return its slope and intercept."""
    class_counts = np.bincount(is_toxic, minlength=2)
    if not class_counts.all():
        return 0.0, 0.0
    weights = (2 / (1 / class_counts).sum() / class_counts)[is_toxic]
    clipped_margins = SIGNIFICANT_MARGIN * np.tanh(margins / SIGNIFICANT_MARGIN)
    features = np.column_stack([clipped_margins, np.ones(len(margins))])
    prior_mean = np.array([PRIOR_SLOPE, 0.0])
    prior_precision = np.diag([SLOPE_DEVIATION**-2, INTERCEPT_DEVIATION**-2])
    coefficients = prior_mean
    # Each step maximizes a quadratic lower bound (Jaakkola and Jordan), so it cannot overshoot.
    for _ in range(CALIBRATION_STEPS):
        log_odds = np.maximum(np.abs(features @ coefficients), 1e-6)
        curvature = (
            features.T * weights * (sigmoid(log_odds) - 0.5) / log_odds
        ) @ features
        rhs = features.T @ (weights * (is_toxic - 0.5)) + prior_precision @ prior_mean
        coefficients = np.linalg.solve(curvature + prior_precision, rhs)
    return max(float(coefficients[0]), MIN_SLOPE), float(coefficients[1])
