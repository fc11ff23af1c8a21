"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear SVMs on hashed character n-grams. One-vs-rest classifiers select the family,
then one-vs-one classifiers select a language from that family. Each classifier is trained in its
own task, and prediction is a single scan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when

from perkwise.llm.texts import SymbolBatch, chunks, normalize_code_points, make_text_udf
from perkwise.llm.training import sigmoid, sample_training_texts

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
# Limit on total weights across all classifiers. The feature space is reduced to stay within it.
MAX_MODEL_WEIGHTS = 2**24
# Characters per training example, kept small so that short texts can also be classified.
PASSAGE_LENGTH = 32
# Texts with no confident prediction are rescored in sections of about this many characters.
SECTION_LENGTH = 96
SVM_COST = 1.0
SVM_EPOCHS = 4
# Log-odds assigned to a decision value exactly on the SVM margin.
LOG_ODDS_AT_MARGIN = 4.0

# The positive and negative labels of a binary classifier.
BinaryProblem = tuple[Sequence[str], Sequence[str]]


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages and the weights of their one-vs-one classifiers."""

    name: str
    languages: list[str]
    machines: list[np.ndarray]

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """Return the language with the highest minimum pairwise margin, and that margin."""
        pair_margins = np.full((len(self.languages),) * 2, np.inf)
        pairs = combinations(range(len(self.languages)), 2)
        for (i, j), margin in zip(pairs, _margins(self.machines, features)):
            pair_margins[i, j], pair_margins[j, i] = margin, -margin
        min_margins = pair_margins.min(axis=1)
        return self.languages[min_margins.argmax()], min_margins.max()


@dataclass(frozen=True)
class ClassifierHierarchy:
    """Trained language families, with one-vs-rest classifier weights if there are several."""

    families: list[LanguageFamily]
    machines: list[np.ndarray]
    feature_bits: int

    def guess(self, texts: list[bytes]) -> pa.Array:
        """Predict the family, language and confidence score of each text."""
        features, offsets = _hash_ngrams(texts, self.feature_bits)
        predictions = [
            self._decide(features[start:end]) for start, end in pairwise(offsets)
        ]
        fields = {
            "family": pa.string(),
            "lang_pred": pa.string(),
            "score": pa.float64(),
        }
        return pa.array(predictions, pa.struct(fields))

    def recognize(self, texts: list[bytes], min_score: float) -> pa.Array:
        """Return whether each text reaches `min_score`, overall or in most of its sections."""
        features, offsets = _hash_ngrams(texts, self.feature_bits)
        mask = [
            self._is_known(features[start:end], min_score)
            for start, end in pairwise(offsets)
        ]
        return pa.array(mask, pa.bool_())

    def _is_known(self, features: np.ndarray, min_score: float) -> bool:
        def is_confident(section: np.ndarray) -> bool:
            return self._decide(section)[-1] >= min_score

        if is_confident(features):
            return True
        sections = np.array_split(
            features, max(round(len(features) / SECTION_LENGTH), 1)
        )
        return sum(map(is_confident, sections)) > len(sections) / 2

    def _decide(self, features: np.ndarray) -> tuple[str, str, float]:
        family, family_margin = self.families[0], np.inf
        if self.machines:
            margins = _margins(self.machines, features)
            second, best = sorted(margins)[-2:]
            family = self.families[margins.index(best)]
            family_margin = (best - second) / 2
        language, margin = family.decide(features)
        score = sigmoid(LOG_ODDS_AT_MARGIN * family_margin) * sigmoid(
            LOG_ODDS_AT_MARGIN * margin
        )
        return family.name, language, score


@dataclass(frozen=True)
class LanguageModel:
    """DataFrame API for training and applying the hierarchical language classifier."""

    hierarchy: ClassifierHierarchy

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        bytes_per_language: int = 2**19,
    ) -> LanguageModel:
        """Train on `text` with non-null `lang`, using up to `bytes_per_language` per language."""
        sample = sample_training_texts(docs, "lang", bytes_per_language)
        languages = sorted(
            row.label for row in sample.select("label").distinct().collect()
        )
        by_family: dict[str, list[str]] = {}
        for language in languages:
            by_family.setdefault(_get_language_family(language, families), []).append(
                language
            )

        ovr = [
            (members, sorted(set(languages) - set(members)))
            for members in by_family.values()
        ]
        ovr = ovr if len(by_family) > 1 else []
        ovo = [
            ([a], [b])
            for members in by_family.values()
            for a, b in combinations(members, 2)
        ]
        bits = min(
            FEATURE_BITS, int(math.log2(MAX_MODEL_WEIGHTS / max(len(ovr + ovo), 1)))
        )
        weights = iter(_train_classifiers(sample, ovr + ovo, bits))
        family_classifiers = [next(weights) for _ in ovr]
        trained_families = [
            LanguageFamily(
                name, members, [next(weights) for _ in combinations(members, 2)]
            )
            for name, members in by_family.items()
        ]
        return cls(ClassifierHierarchy(trained_families, family_classifiers, bits))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `family`, `lang_pred` and a `score` from 0 to 1 for each input row.

        Predictions use the full text and no other column; null ids are passed through. Texts that
        are null or have no letters get `und`, score 0 and a null family, as do all texts if the
        model has no trained languages. Ties are broken alphabetically by language.
        """
        predictions = docs.select("doc_id", self._guess().alias("guess"))
        return predictions.select("doc_id", "guess.*")

    def keep_recognized(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter `docs` to rows whose text reaches `min_score` in a trained language.

        Multilingual texts score low overall because no single language dominates. They are kept if
        most sections reach `min_score`, each in any trained language. A model with no trained
        languages drops only texts without letters.
        """
        if not self.hierarchy.families:
            return docs.where(_has_letter())
        is_known = make_text_udf(
            partial(self.hierarchy.recognize, min_score=min_score), "boolean"
        )
        return docs.where(_has_letter()).where(is_known("text"))

    def _guess(self) -> Column:
        schema = "struct<family: string, lang_pred: string, score: double>"
        unknown = struct(lit(None), lit(UNDETERMINED), lit(0.0)).cast(schema)
        if not self.hierarchy.families:
            return unknown
        prediction = make_text_udf(self.hierarchy.guess, schema)("text")
        return when(_has_letter(), prediction).otherwise(unknown)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _get_language_family(language: str, families: Mapping[str, Sequence[str]]) -> str:
    code = re.split("[-_]", language.lower())[0]
    return next(
        (name for name, codes in families.items() if {code, language} & {*codes}),
        language,
    )


def _hash_ngrams(texts: list[bytes], bits: int) -> SymbolBatch:
    """Return one row per letter or word separator, with hashes of the n-grams ending there."""
    letters = normalize_code_points(texts, "LM")
    keep_mask = letters.values != 0
    keep_mask[1:] |= letters.values[:-1] != 0
    symbols, offsets = letters.where(keep_mask)
    text_starts = offsets[offsets < len(symbols)]
    features = np.empty((len(symbols), MAX_NGRAM_LENGTH - 1), np.intp)
    hashes = symbols * np.uint32(0x9E3779B1)
    for column in features.T:
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = 0
        hashes = ((hashes ^ (hashes >> 15)) + symbols) * np.uint32(0x9E3779B1)
        column[:] = hashes >> (32 - bits)
    return SymbolBatch(features, offsets)


def _margins(classifiers: list[np.ndarray], features: np.ndarray) -> list[float]:
    """Return decision values normalized to one passage. Shorter texts get smaller magnitudes."""
    num_passages = max(len(features), 1) / PASSAGE_LENGTH
    scale = max(num_passages, math.sqrt(num_passages))
    return [float(weights.take(features).sum()) / scale for weights in classifiers]


def _train_classifiers(
    sample: DataFrame, problems: list[BinaryProblem], bits: int
) -> list[np.ndarray]:
    """Fit SVM weights per problem, downsampling each class to about two languages' worth of text."""
    if not problems:
        return []
    targets = [
        {
            "machine": problem_id,
            "label": label,
            "sign": sign,
            "stride": math.ceil(len(labels) / 2),
        }
        for problem_id, problem in enumerate(problems)
        for sign, labels in zip((1, -1), problem)
        for label in labels
    ]

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("text")
        signs = rows["sign"].to_numpy()
        weights = fit_svm(
            *(
                _extract_passage_features(rows.filter(signs == s), bits)
                for s in (1, -1)
            ),
            2**bits,
        )
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
        )

    targets = sample.sparkSession.createDataFrame(pa.Table.from_pylist(targets))
    examples = sample.join(broadcast(targets), "label").repartition(
        2 * len(problems), "machine"
    )
    trained = examples.groupBy("machine").applyInArrow(
        train, "machine bigint, weights binary"
    )
    return [np.frombuffer(row.weights, np.float32) for row in sorted(trained.collect())]


def _extract_passage_features(class_rows: pa.Table, bits: int) -> np.ndarray:
    """Return a feature row for every `stride`-th passage in one class of a binary problem."""
    stride = class_rows["stride"][0].as_py()
    passages = []
    for texts in chunks(class_rows["text"].combine_chunks()):
        features = _hash_ngrams(texts, bits).values
        shape = (
            math.ceil(len(features) / PASSAGE_LENGTH),
            PASSAGE_LENGTH * features.shape[1],
        )
        passages.append(np.resize(features, shape)[::stride].astype(np.int32))
    return np.concatenate(passages)


def fit_svm(
    positive: np.ndarray, negative: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit hinge-loss SVM weights by dual coordinate descent (Hsieh et al., 2008).

    Each example is a row of feature indexes. Class weights are balanced.
    """
    examples = np.concatenate([positive, negative])
    width = examples.shape[1]
    signs = [1] * len(positive) + [-1] * len(negative)
    total_cost = SVM_COST * len(examples) / (2 * width)
    costs = {
        1: total_cost / max(len(positive), 1),
        -1: total_cost / max(len(negative), 1),
    }
    weights = np.zeros(num_features)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            features, sign = examples[i], signs[i]
            margin_violation = 1 - sign * weights.take(features).sum()
            if margin_violation > 0 or duals[i] > 0:
                squared_norm = np.count_nonzero(features[:, None] == features)
                dual = min(
                    max(duals[i] + margin_violation / squared_norm, 0), costs[sign]
                )
                np.add.at(weights, features, sign * (dual - duals[i]))
                duals[i] = dual
    return weights.astype(np.float32)
