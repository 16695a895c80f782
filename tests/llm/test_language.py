"""Tests for Kneser-Ney models against the reference formula and language ID on synthetic text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from earlytally.llm.kneser_ney import ALPHABET_SIZE, count_ngrams, fit_character_models
from earlytally.llm.language import (
    fit_language_identifier,
    identify_languages,
    language_predictions,
)
from tests.llm.rows import make_documents, generate_text, with_clashing_columns

SYLLABLES = {"aa": "ta ri mo ke lu", "bb": "ta ré mö sch un", "cc": "да ни ко ле му"}
SENTENCES = ["abab cab bca", "aab abc", "cc ab ab"]


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def reference_probability(ngram: str) -> float:
    padded = [f"  {sentence} " for sentence in SENTENCES]
    counts_by_order = {
        3: Counter(t[i : i + 3] for t in padded for i in range(len(t) - 2))
    }
    for order in (2, 1):
        counts_by_order[order] = Counter(
            longer_ngram[1:] for longer_ngram in counts_by_order[order + 1]
        )
    probability = 1 / ALPHABET_SIZE
    for order in (1, 2, 3):
        n1, n2 = (
            list(counts_by_order[order].values()).count(freq) + 1 for freq in (1, 2)
        )
        discount, suffix = n1 / (n1 + 2 * n2), ngram[-order:]
        context_counts = [
            n
            for other, n in counts_by_order[order].items()
            if other[:-1] == suffix[:-1]
        ]
        if context_counts:
            discounted_count = max(counts_by_order[order][suffix] - discount, 0)
            probability = (
                discounted_count + discount * len(context_counts) * probability
            ) / sum(context_counts)
    return probability


@pytest.fixture(scope="module")
def counts(spark):
    return count_ngrams(
        make_labelled_df(spark, [("x", s) for s in SENTENCES]).select("lang", "text"), 3
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(i, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(1200)
    ]
    return fit_language_identifier(
        make_labelled_df(spark, rows + [(None, "unnamed"), ("dd", None), ("ee", "123")])
    )


def test_probabilities_match_reference(counts):
    ngrams = [a + b + c for a in "abc z" for b in "abc z" for c in "abc z"]
    actual = fit_character_models(counts, 3, 1000).probabilities(pa.array(ngrams))[0]
    assert actual == pytest.approx([reference_probability(ngram) for ngram in ngrams])


def test_models_above_collect_limit_match_reference(counts):
    ngrams = [a + b + c for a in "abc z" for b in "abc z" for c in "abc z"]
    actual = fit_character_models(counts, 3, 9).probabilities(pa.array(ngrams))[0]
    assert actual == pytest.approx([reference_probability(ngram) for ngram in ngrams])


def test_predictions_are_independent_of_collect_limit(spark):
    syllables_by_lang = SYLLABLES | {"dd": "山 川 𠀋 木 雨"}
    rows = [
        (lang, generate_text(i, 20, syllables))
        for lang, syllables in syllables_by_lang.items()
        for i in range(60)
    ]
    texts = [
        generate_text(i, i % 9, syllables)
        for syllables in syllables_by_lang.values()
        for i in range(100, 118)
    ]
    edge_cases = [(-1, None), (-1, "12 — ?!"), (None, "xyqz tari"), (None, "да 山")] * 2
    docs = make_documents(spark, list(enumerate(texts)) + edge_cases)

    def fit_and_predict(**options) -> list:
        predictions_df = identify_languages(
            docs, fit_language_identifier(make_labelled_df(spark, rows), **options)
        )
        return sorted(
            predictions_df.collect(),
            key=lambda row: (str(row.doc_id), row.bits_per_char or 0),
        )

    for joined, collected in zip(
        fit_and_predict(most_entries=80), fit_and_predict(), strict=True
    ):
        assert (joined[:2], joined.rejected) == (collected[:2], collected.rejected)
        assert joined.score == pytest.approx(collected.score, rel=1e-9)
        assert (joined.bits_per_char or 0) == pytest.approx(
            collected.bits_per_char or 0, rel=1e-9
        )


@pytest.mark.parametrize("most_entries", [1000, 9])
def test_probabilities_sum_to_one_for_collected_and_joined_models(counts, most_entries):
    models = fit_character_models(counts, 3, most_entries)
    for context in ("ab", " c", "zz"):
        *seen_probs, unseen_prob = models.probabilities(
            pa.array([context + char for char in "abc z"])
        )[0]
        assert sum(seen_probs) + unseen_prob * (ALPHABET_SIZE - 4) == pytest.approx(1)


def test_identifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    languages = list(SYLLABLES)
    rows = [
        (i, generate_text(i, 60, SYLLABLES[languages[i % 3]]))
        for i in range(3000, 3600)
    ]
    predictions = identify_languages(make_documents(spark, rows), identifier).collect()
    assert all(
        row.lang_pred == languages[row.doc_id % 3] and row.score > 0.99
        for row in predictions
    )
    assert np.mean([row.rejected for row in predictions]) < 0.05


def test_handles_edge_case_rows(spark, identifier):
    rows = [(1, None), (2, ""), (3, "12 — ?!"), (4, generate_text(4, 60, "xy qz wv"))]
    rows += [
        (
            None,
            generate_text(5, 40, SYLLABLES["aa"])
            + generate_text(5, 400_000, SYLLABLES["cc"]).upper(),
        )
    ]
    predictions = identify_languages(
        make_documents(spark, rows + rows[:1]), identifier
    ).collect()
    assert [row[1:] for row in predictions[:3] + predictions[5:]] == [
        ("und", 0.0, None, True)
    ] * 4
    assert predictions[3].lang_pred in SYLLABLES and predictions[3].rejected
    assert predictions[4].lang_pred == "cc" and not predictions[4].rejected
    assert identify_languages(make_documents(spark, []), identifier).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    predictions_df = identify_languages(
        make_documents(spark, [(1, "text")]),
        fit_language_identifier(make_labelled_df(spark, [])),
    )
    assert predictions_df.collect() == [(1, "und", 0.0, None, True)]


def test_job_is_accurate_on_held_out_rows(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = language_predictions(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95
