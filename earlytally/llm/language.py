"""Language identification by selecting the character model with the lowest cross-entropy.

A tenth of the training texts forms a calibration set, scored by models fitted without it. These
scores calibrate prediction confidence and set per-language rejection thresholds in bits per character.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    log,
    map_from_arrays,
    percentile,
    pmod,
    xxhash64,
)

from earlytally.llm.corpus import (
    in_fold,
    read_corpus_table,
    select_texts,
    text_or_empty,
)
from earlytally.llm.kneser_ney import (
    CharacterModels,
    DistributedCharacterModels,
    count_ngrams,
    fit_character_models,
)
from earlytally.scratch import materialize

UNDETERMINED = "und"

# Candidate likelihood exponents. Characters are not independent, so 1 tends to be overconfident.
_INVERSE_TEMPERATURES = (1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01)
# Minimum number of texts for a length band to get its own rejection threshold.
_MIN_TEXTS_PER_BAND = 100


def is_held_out() -> Column:
    """Return a predicate for the quarter of the documents held out for evaluation."""
    return in_fold(4, 2)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.drop("doc_id").columns
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models and their calibration parameters.

    `sharpness` is the inverse temperature. `limits` holds the rejection thresholds in bits per
    character, keyed by language or by language and length band.
    """

    models: CharacterModels | DistributedCharacterModels
    sharpness: float
    limits: dict[str, float]


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.01,
    most_entries: int = 1_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every row that has a `lang` and contains at least one letter.

    `false_rejection_rate` is the fraction of genuine texts that the thresholds may reject. N-grams
    are never pruned: models with more than `most_entries` are joined to the texts instead of being
    collected and broadcast, with the same results. Rows are not deduplicated.
    """
    if order < 2:
        raise ValueError("a model needs at least one character of context")
    texts = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Split by text rather than id so that duplicates of calibration texts cannot leak into training.
    texts = texts.withColumn("calibrates", pmod(xxhash64("text"), 10) == 0)
    counts = materialize(count_ngrams(texts, order))
    train_split_models = fit_character_models(
        counts.filter("NOT calibrates"), order, most_entries
    )
    calibration_texts = texts.filter(
        col("calibrates") & col("lang").isin(*train_split_models.languages)
    )
    scored = materialize(_score_texts(calibration_texts, train_split_models, "lang"))
    return LanguageIdentifier(
        fit_character_models(counts, order, most_entries),
        _fit_inverse_temperature(scored),
        _fit_rejection_thresholds(scored, false_rejection_rate),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `bits_per_char` and `rejected` for every row.

    `lang_pred` is the most likely trained language, with ties broken alphabetically, and `score` is
    its probability among the trained languages. `rejected` flags texts that fit even that language
    worse than genuine texts of similar length, such as junk or an unknown language; it is false
    when there were no calibration texts.

    Null texts and texts without letters are labeled `und` with score 0 and rejected, as is every
    text if no language was trained. Long texts are not truncated. Duplicate rows and null ids get
    no special handling, other columns are ignored, and empty input gives empty output.
    """
    thresholds = map_from_arrays(
        lit(list(identifier.limits)).cast("array<string>"),
        lit(list(identifier.limits.values())).cast("array<double>"),
    )
    threshold = coalesce(
        thresholds[_language_length_band()], thresholds[col("best")], lit(float("inf"))
    )
    return _score_texts(select_texts(docs), identifier.models, "doc_id").select(
        "doc_id",
        coalesce("best", lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(_confidence(identifier.sharpness), lit(0.0)).alias("score"),
        col("bits").alias("bits_per_char"),
        coalesce(col("bits") > threshold, lit(True)).alias("rejected"),
    )


def _score_texts(
    texts: DataFrame,
    models: CharacterModels | DistributedCharacterModels,
    passthrough_col: str,
) -> DataFrame:
    """Return `passthrough_col`, `length`, `entropies`, and the `best` language with its `bits`."""
    languages = lit(list(models.languages)).cast("array<string>")
    return (
        models.measure(texts, passthrough_col)
        .withColumn("bits", array_min("entropies"))
        .withColumn(
            "best", get(languages, expr("int(array_position(entropies, bits)) - 1"))
        )
    )


def _confidence(inverse_temperature: float) -> Column:
    """Return the temperature-scaled softmax probability of the best language."""
    bits = col("bits")
    scale = inverse_temperature * col("length")
    return 1 / aggregate(
        "entropies",
        lit(0.0),
        lambda acc, entropy: acc + 2 ** ((bits - entropy) * scale),
    )


def _language_length_band() -> Column:
    """Build a key from the best language and log4 length bucket, since short texts vary more."""
    return concat_ws("/", "best", floor(log(4.0, "length")))


def _fit_inverse_temperature(scored: DataFrame) -> float:
    """Select the inverse temperature with the lowest Brier score (mean squared error)."""
    is_correct = (col("best") == col("lang")).cast("double")
    errors = [
        F.round(avg((_confidence(value) - is_correct) ** 2), 9)
        for value in _INVERSE_TEMPERATURES
    ]
    return _INVERSE_TEMPERATURES[
        np.argmin([error or 0 for error in scored.agg(*errors).first()])
    ]


def _fit_rejection_thresholds(
    scored: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    # Round up to two decimals to bound the distinct values the exact percentile keeps in memory.
    threshold = percentile(ceil(col("bits") * 100), 1 - false_rejection_rate) / 100
    thresholds = (
        scored.filter("best = lang")
        .select(
            "best",
            "bits",
            explode(array("best", _language_length_band())).alias("band"),
        )
        .groupBy("best", "band")
        .agg(threshold.alias("bits"), count("*").alias("texts"))
        .filter((col("texts") >= _MIN_TEXTS_PER_BAND) | (col("band") == col("best")))
    )
    return dict(thresholds.select("band", "bits").collect())
