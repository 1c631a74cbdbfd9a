"""Identify a text's language by choosing the character model with the lowest cross-entropy."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, percentile_approx, pmod, xxhash64

from offblock.llm.counting import top_k_by_count
from offblock.llm.kneser_ney import KneserNey, extract_ngrams
from offblock.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    make_text_udf,
    struct_array,
    slice_texts,
)
from offblock.scratch import staged

UNDETERMINED = "und"
MAX_NGRAMS = 2_000_000
FALSE_REJECTION_RATE = 0.001

_CALIBRATION_MODULUS = 10
# Topic adds variance at any text length, roughly equal to the sampling noise of this many n-grams.
_TOPIC_NGRAMS = 100
# Minimum rejection threshold, so clean texts are accepted even if all calibration texts are clean.
_MIN_DEVIATION = 4.0
_RESULT_SCHEMA = "lang string, score double, cross_entropy double, deviation double, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, with calibration data for rejecting texts that match no language.

    ``usual_bits`` holds the mean and standard deviation of n-gram surprisal on held-out text.
    """

    models: Mapping[str, KneserNey]
    usual_bits: Mapping[str, tuple[float, float]]
    max_deviation: Mapping[str, float] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return one prediction struct per text. See ``with_language`` for the fields."""
        ngrams, counts = extract_ngrams(texts)
        is_scorable = (counts > 0) & bool(self.models)
        langs = list(self.models)
        lengths = counts[is_scorable]
        lang_indices = np.full(len(texts), len(langs))
        score, cross_entropy, deviation = np.zeros((3, len(texts)))
        if is_scorable.any():
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            starts = sizes_to_offsets(lengths)[:-1]
            total_bits = np.array(
                [
                    np.add.reduceat(
                        self.models[lang].bits(unique_ngrams)[indices], starts
                    )
                    for lang in langs
                ]
            )
            lang_indices[is_scorable] = total_bits.argmin(axis=0)
            score[is_scorable] = 1 / np.exp2(total_bits.min(axis=0) - total_bits).sum(
                axis=0
            )
            cross_entropy[is_scorable] = total_bits.min(axis=0) / lengths
            mean, std = np.array([self.usual_bits[lang] for lang in langs])[
                lang_indices[is_scorable]
            ].T
            std_error = std * np.sqrt(1 / lengths + 1 / _TOPIC_NGRAMS)
            deviation[is_scorable] = (cross_entropy[is_scorable] - mean) / std_error
        thresholds = np.array(
            [*(self.max_deviation.get(lang, np.inf) for lang in langs), -np.inf]
        )
        return struct_array(
            lang=pa.array([*langs, UNDETERMINED]).take(lang_indices),
            score=score,
            cross_entropy=pa.array(cross_entropy, mask=~is_scorable),
            deviation=pa.array(deviation, mask=~is_scorable),
            rejected=deviation > thresholds[lang_indices],
        )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for group in table.group_by(["lang", "held_back"]).aggregate([]).to_pylist():
            lang = group["lang"]
            is_holdout = group["held_back"]
            group_filter = (pc.field("lang") == lang) & (
                pc.field("held_back") == is_holdout
            )
            texts = table.filter(group_filter)["text"]
            for text_slice in slice_texts(texts):
                ngrams, counts = np.unique(
                    extract_ngrams(texts[text_slice])[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "n": counts,
                        "n_held_back": counts * is_holdout,
                    }
                )


def _collect_top_ngrams(texts: DataFrame, max_grams: int) -> pa.Table:
    """Collect the most frequent n-grams per language, up to ``max_grams`` in total."""
    counts = (
        map_batches(
            texts, _count_ngrams, "lang string, gram long, n long, n_held_back long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum("n_held_back").alias("n_held_back"))
    )
    with staged(counts) as staged_counts:
        num_languages = staged_counts.select("lang").distinct().count()
        return top_k_by_count(
            staged_counts, "gram", max_grams // max(num_languages, 1), ["lang"]
        ).toArrow()


def _surprisal_stats(
    model: KneserNey, ngrams: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    surprisal = model.bits(ngrams)
    mean = np.average(surprisal, weights=counts)
    return mean, max(1.0, np.sqrt(np.average((surprisal - mean) ** 2, weights=counts)))


def fit_language_models(
    docs: DataFrame,
    max_grams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Fit one model per language on the rows with non-null ``text`` and ``lang``.

    N-grams are counted in Spark. The models use the ``max_grams`` most frequent ones, split evenly
    across languages, which bounds the data collected and broadcast.

    To calibrate rejection, a 10% holdout set is scored by models trained without it, and each
    language's threshold is set so that ``false_rejection_rate`` of its texts exceed it. A language
    with too few texts for a holdout set rejects nothing.
    """
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
    texts = docs.select("text", "lang", is_holdout.alias("held_back")).dropna()
    counts = _collect_top_ngrams(texts, max_grams).sort_by("gram")
    models = {}
    calibration_models = {}
    surprisal_stats = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        ngrams = lang_counts["gram"].to_numpy().view(np.uint64)
        n_total = lang_counts["n"].to_numpy()
        n_holdout = lang_counts["n_held_back"].to_numpy()
        models[lang] = KneserNey(ngrams, n_total)
        calibration_models[lang] = KneserNey(
            ngrams[n_total > n_holdout], (n_total - n_holdout)[n_total > n_holdout]
        )
        surprisal_stats[lang] = _surprisal_stats(
            calibration_models[lang], ngrams, n_holdout if n_holdout.any() else n_total
        )

    holdout_predictions = with_language(
        texts.filter("held_back"), LanguageModels(calibration_models, surprisal_stats)
    )
    threshold = percentile_approx("language.deviation", 1 - false_rejection_rate)
    thresholds = (
        holdout_predictions.filter("language.lang = lang")
        .groupBy("lang")
        .agg(greatest(threshold, lit(_MIN_DEVIATION)))
    )
    return LanguageModels(models, surprisal_stats, dict(thresholds.collect()))


def with_language(
    docs: DataFrame, models: LanguageModels, output: str = "language"
) -> DataFrame:
    """Add a struct column with the language predicted from the full ``text``, without a shuffle.

    The struct contains ``lang``, the language with the lowest ``cross_entropy`` in bits per n-gram
    (ties broken alphabetically); ``score``, its probability among the trained languages;
    ``deviation``, the number of standard errors by which the cross-entropy exceeds that language's
    mean; and ``rejected``, which is true if the deviation exceeds the language's threshold.

    Only letters are scored, after lowercasing. Texts that are null or have no letters are labelled
    ``und`` with score 0 and rejected, as are all texts if no language model was trained.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_models.value.predict(texts),
        _RESULT_SCHEMA,
    )
    return docs.withColumn(output, predict_udf("text"))
