"""Tests for the factorization machine and toxicity model, evaluated on held-out rows."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from earlytally.llm.factorization import FactorizationMachine, TrainingConfig
from earlytally.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.rows import make_documents, generate_text


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_paired_corpus(ids: range) -> list[tuple]:
    """Generate labelled rows where two placeholder insults are each toxic with only one of two groups."""
    rng, rows = random.Random(ids.start), []
    for doc_id in ids:
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            ("grubby", "slimy")[insult],
            ("Zorks", "Blips")[group],
            *generate_text(doc_id, 40).split(),
        ]
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))), int(insult == group))
        )
    return rows


def test_probability_includes_all_pairwise_interactions_of_active_features():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    active_features = [0, 2, 3, 5]
    interactions = sum(
        model.factors[i] @ model.factors[j] for i, j in combinations(active_features, 2)
    )
    log_odds = np.array(
        [-0.5, -0.5 + model.weights[active_features].sum() + interactions]
    )
    actual = model.probabilities(2, np.ones(4, dtype=int), np.array(active_features))
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_that_linear_weights_cannot_capture(spark):
    train_rows = make_paired_corpus(range(1500))
    test_rows = make_paired_corpus(range(2000, 2400))
    train_df = make_documents(spark, [row[:2] for row in train_rows])
    labels_df = make_labels(spark, [row[::2] for row in train_rows])

    def evaluate_accuracy(config: TrainingConfig) -> float:
        model = fit_toxicity_model(train_df, labels_df, training=config)
        scores = dict(
            score_toxicity(
                make_documents(spark, [r[:2] for r in test_rows]), model
            ).collect()
        )
        return np.mean(
            [(scores[doc_id] >= 0.7) == toxic for doc_id, _, toxic in test_rows]
        )

    assert evaluate_accuracy(TrainingConfig()) > 0.97
    assert evaluate_accuracy(TrainingConfig(factor_penalty=1e9)) < 0.65


def test_learns_interactions_between_terms_missed_by_feature_screening(spark):
    # The filler appears in every document, so it fills all feature slots for the most frequent terms.
    filler = " alphabetical bravissimo charleston deltaplane"
    train_rows = make_paired_corpus(range(1500))
    test_rows = make_paired_corpus(range(2000, 2400))
    train_df, test_df = (
        make_documents(spark, [(r[0], r[1] + filler) for r in rows])
        for rows in (train_rows, test_rows)
    )
    model = fit_toxicity_model(
        train_df, make_labels(spark, [row[::2] for row in train_rows]), features=16
    )
    scores = dict(score_toxicity(test_df, model).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.7) == toxic for doc_id, _, toxic in test_rows])
        > 0.97
    )


def test_distinguishes_repeated_term_from_single_occurrence(spark):
    # "grub" is a placeholder term that is toxic only when repeated.
    rows = [
        (i, f"grub {generate_text(i, 30)}" + " Grub!" * (i % 4 == 0))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    model = fit_toxicity_model(make_documents(spark, rows), make_labels(spark, labels))
    clean_df = drop_toxic(make_documents(spark, rows[300:]), model)
    assert [row.doc_id for row in clean_df.collect()] == [
        i for i in range(300, 400) if i % 4
    ]


def test_scores_edge_case_rows(spark):
    # "grubby" is a placeholder for a toxic term.
    rows = [(i, generate_text(i, 30) + " grubby" * (i % 4 == 0)) for i in range(200)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "GRUBBY!"),
        (3, generate_text(3, 90_000) + " grubby"),
        (4, "ta"),
    ] * 2
    model = fit_toxicity_model(
        make_documents(spark, rows + edge_cases[:3]),
        make_labels(spark, labels),
        rows_per_class=120,
    )
    scores = score_toxicity(make_documents(spark, edge_cases), model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score >= 0.7 for row in scores] == [False, False, True, True, False] * 2

    clean_df = drop_toxic(make_documents(spark, edge_cases), model)
    assert clean_df.columns == make_documents(spark, edge_cases).columns
    assert [row.doc_id for row in clean_df.collect()] == [1, 2, 4] * 2
    assert score_toxicity(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 0), (2, 1)]])
def test_keeps_all_rows_when_training_data_is_uninformative(spark, marks):
    docs = make_documents(spark, [(1, ""), (2, None), (3, "some text")])
    assert (
        drop_toxic(docs, fit_toxicity_model(docs, make_labels(spark, marks))).count()
        == 3
    )


def test_job_is_accurate_on_held_out_rows(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = toxicity_scores(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    clean_rows, toxic_rows = (
        [r for r in rows if r.held_out and r.toxic == label] for label in (0, 1)
    )
    assert (
        np.mean(
            [toxic.score > clean.score for toxic in toxic_rows for clean in clean_rows]
        )
        > 0.9
    )
    assert np.mean([row.predicted for row in clean_rows]) < 0.03
    assert np.mean([row.predicted for row in toxic_rows]) > 0.6
