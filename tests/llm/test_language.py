"""Tests for language identification on unseen synthetic texts, within and across families."""

import numpy as np
import pytest

from perkwise.llm.language import LanguageModel, fit_svm
from perkwise.llm.training import sample_training_texts
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

# The first three languages differ only in their last two syllables.
SYLLABLES = {
    "da": ("sk", "en", "er", "de", "og", "ig", "øj", "æv"),
    "no": ("sk", "en", "er", "de", "og", "ig", "øy", "kj"),
    "sv": ("sk", "en", "er", "de", "og", "ig", "öv", "äl"),
    "it": ("zi", "one", "gli", "che", "tto", "la", "mi", "re"),
    "made-up": ("ку", "да", "но", "ви", "ст", "ра", "ли", "ме"),
}


def labelled(ids, n_words):
    languages = [list(SYLLABLES)[i % len(SYLLABLES)] for i in ids]
    return [
        (i, generate_text(i, n_words, SYLLABLES[lang]), lang)
        for i, lang in zip(ids, languages)
    ]


@pytest.fixture(scope="module")
def model(shuffling_spark):
    rows = labelled(range(100), 120)
    rows += [
        rows[0],
        (None, rows[1][1], "no"),
        (500, None, "da"),
        (501, rows[2][1], None),
    ]
    return LanguageModel.fit(with_conflicting_columns(documents(shuffling_spark, rows)))


def test_fits_one_svm_per_language_pair_within_a_family(model):
    actual = [
        (family.name, family.languages, len(family.machines))
        for family in model.hierarchy.families
    ]
    expected = [("germanic", ["da", "no", "sv"], 3), ("romance", ["it"], 0)]
    assert actual == [*expected, ("made-up", ["made-up"], 0)]


def test_identifies_unseen_short_texts_regardless_of_input_label(spark, model):
    rows = labelled(range(1_000, 1_500), 8)
    docs = documents(spark, [(i, text.upper(), "it") for i, text, _ in rows])
    predictions = {row.doc_id: row for row in model.identify(docs).collect()}
    assert np.mean([predictions[i].lang_pred == lang for i, _, lang in rows]) > 0.97
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 20_000, SYLLABLES["it"])
        + " "
        + generate_text(2, 120_000, SYLLABLES["sv"])
    )
    assert model.identify(documents(spark, [(1, text)])).first().lang_pred == "sv"


def test_texts_without_a_known_language_are_rejected(spark, model):
    valid_text = generate_text(7, 50, SYLLABLES["da"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ٣ \u0301"),
        (4, generate_text(1, 200, tuple("山川田中日本大小"))),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, valid_text), (5, valid_text), (None, valid_text)])
    )
    predictions = model.identify(docs).where("doc_id < 4")
    assert to_multiset(predictions) == to_multiset(
        (i, None, "und", 0.0) for i in (1, 2, 3)
    )
    recognized = model.keep_recognized(docs)
    assert recognized.dtypes == docs.dtypes and to_multiset(
        recognized.select("doc_id")
    ) == to_multiset([(5,), (5,), (None,)])


def test_keeps_texts_that_mix_known_languages(spark, model):
    def generate_mixed_text(seed):
        return " ".join(
            generate_text(seed, 60, SYLLABLES[lang]) for lang in ("da", "it", "no")
        )

    unknown_language_text = (
        generate_text(0, 10, SYLLABLES["da"])
        + " "
        + generate_text(1, 600, tuple("山川田中日本大小"))
    )
    docs = documents(
        spark,
        [
            (-1, unknown_language_text),
            *((i, generate_mixed_text(i)) for i in range(20)),
        ],
    )
    assert model.identify(docs).where("doc_id >= 0 AND score < 0.5").count() > 5
    assert to_multiset(model.keep_recognized(docs).select("doc_id")) == to_multiset(
        (i,) for i in range(20)
    )


@pytest.mark.parametrize(
    "labels, expected",
    [((None, None), "und"), (("da", None), "da"), (("da", "it"), "da")],
)
def test_handles_insufficient_training_data(spark, labels, expected):
    docs = documents(spark, [(1, "og de", labels[0]), (2, "123", labels[1])])
    model = LanguageModel.fit(docs)
    assert dict(model.identify(docs).select("doc_id", "lang_pred").collect()) == {
        1: expected,
        2: "und",
    }
    assert to_multiset(model.keep_recognized(docs).select("doc_id")) == to_multiset(
        [(1,)]
    )


def test_training_sample_is_bounded_deduplicated_and_deterministic(spark):
    rows = labelled(range(1_000), 60) + [
        (i, "a copy", "da") for i in range(2_000, 2_500)
    ]
    docs = documents(
        spark,
        [
            *rows,
            (-1, generate_text(0, 9_000), "it"),
            (-2, generate_text(1, 9_000), "long"),
        ],
    )
    sample = sample_training_texts(docs, "lang", 8_000).collect()
    assert to_multiset(sample) == to_multiset(
        set(sample_training_texts(docs.repartition(3), "lang", 8_000).collect())
    )
    for lang in SYLLABLES:
        assert (
            7_000
            < sum(len(row.text.encode()) for row in sample if row.label == lang)
            < 9_000
        )
    assert "long" in {row.label for row in sample}


def test_svm_places_separable_examples_on_the_margins():
    positive = np.array([[0, 1], [0, 2]])
    negative = np.array([[3, 1], [3, 2]])
    weights = fit_svm(np.tile(positive, (20, 1)), np.tile(negative, (20, 1)), 4)
    assert weights == pytest.approx([1, 0, 0, -1], abs=0.05)
