"""Test that the per-class language models are normalized and detect insults in unseen texts."""

import random

import numpy as np
import pytest

from perkwise.llm import kneser_ney
from perkwise.llm.toxicity import ToxicityModel
from tests.llm.support import documents, generate_text, with_conflicting_columns

# Synthetic words used as placeholders for insults in these tests.
INSULTS = ("grubwit", "grubwits", "snarfling", "blorthead", "quaggard")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def labelled(doc_ids):
    rows = []
    for i in doc_ids:
        rng = random.Random(-i)
        words = generate_text(i, rng.randint(10, 400)).split()
        for _ in range(max(2, len(words) // 40) * (i % 8 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(shuffling_spark):
    rows = labelled(range(600))
    # Near-duplicates of a single document make up most of the toxic class.
    rows += [(i, f"{rows[8][1]} {generate_text(i, 2)}") for i in range(1_000, 3_400, 8)]
    labels = [(i, int(i % 8 == 0)) for i, _ in rows] + [
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    docs = with_conflicting_columns(
        documents(shuffling_spark, [*rows, rows[0], (None, "no id"), (700, None)])
    )
    labels = shuffling_spark.createDataFrame(
        [*labels, (700, 1), (-1, 1)], LABELS_SCHEMA
    )
    return ToxicityModel.fit(docs, with_conflicting_columns(labels))


def test_classifies_unseen_texts(spark, model):
    scored = model.score(documents(spark, labelled(range(5_000, 5_800)))).collect()
    assert np.mean([row.score >= 0.3 for row in scored if row.doc_id % 8 == 0]) > 0.95
    assert np.mean([row.score >= 0.3 for row in scored if row.doc_id % 8]) < 0.01


def test_scores_edge_case_texts(spark, model):
    toxic_suffix_text = generate_text(1, 100_000) + " Grubwit, lo!" * 4_000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, toxic_suffix_text),
        (5, generate_text(1, 100_000)),
        (None, "quaggard ka"),
    ]
    scored = model.score(
        with_conflicting_columns(documents(spark, rows + rows))
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 2 * len(set(scored)) == 2 * len(rows)
    assert scores[1] == scores[2] == scores[3] == 0
    assert scores[5] < 0.3 < min(scores[4], scores[None])


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs = documents(spark, labelled(range(10)))
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    (score,) = {row.score for row in model.score(docs).collect()}
    assert 0 < score < 0.3


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    contexts, words = np.divmod(rng.choice(60 * 200, 2_000, replace=False), 200)
    counts = rng.geometric(0.5, (2_000, 2))
    counts[words < 10] *= [0, 40]
    models = kneser_ney.ClassModels.estimate(contexts, words, words // 5, counts)
    assert len(models.pairs.keys)

    # Query every known word, one out-of-vocabulary word per stem, and one unseen stem.
    query_words = np.array([*range(200), *[-1] * 41])
    stems = np.array([*np.arange(200) // 5, *range(40), -1])
    multiplicities = np.array(
        [1] * 200
        + [kneser_ney.UNSEEN_VOCAB_SIZE] * 40
        + [kneser_ney.UNSEEN_VOCAB_SIZE**2]
    )
    for context in range(61):
        log_probs = models.log_probabilities(
            np.full(len(query_words), context), query_words, stems
        )
        assert multiplicities @ np.exp(log_probs) == pytest.approx([1, 1], abs=1e-4)
