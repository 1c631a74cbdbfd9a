"""Test the Kneser-Ney character models and language predictions on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from offblock.llm.kneser_ney import KneserNey, extract_ngrams
from offblock.llm.language_id import fit_language_models, with_language
from offblock.llm.queries import document_languages, fit_on_training_split
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows, to_sorted_tuples

SENTENCE = "the cat sat on the mat and the rat sat on the hat that the cat had"


def gram(text):
    return int.from_bytes(text.encode("utf-16-be"))


@pytest.fixture(scope="module")
def model():
    return KneserNey(
        *np.unique(extract_ngrams(pa.array([SENTENCE]))[0], return_counts=True)
    )


@pytest.fixture(scope="module")
def corpus(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/documents.parquet")


def test_ngrams_contain_lowercase_letters_and_word_boundaries():
    ngrams, counts = extract_ngrams(pa.array(["1 Äb, -c", "", "42!", "d"]))
    expected = ["   ä", "  äb", " äb ", "äb c", "b c ", "   d", "  d "]
    assert (ngrams.tolist(), counts.tolist()) == (
        [gram(text) for text in expected],
        [5, 0, 0, 2],
    )


@pytest.mark.parametrize("context", ["the", " ca", "zat", "qqq"])
def test_probabilities_sum_to_one(model, context):
    ngrams = np.uint64(gram(context + "\0")) + np.arange(1 << 16, dtype=np.uint64)
    assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("query", ["the ", "that", " cat", "zzat", "thez"])
def test_probabilities_match_recursive_definition(model, query):
    def reference_probability(counts, suffix):
        if not suffix:
            return 1 / (1 << 16)
        lower_order_prob = reference_probability(
            Counter(ngram[1:] for ngram in counts), suffix[1:]
        )
        successor_counts = [
            count for ngram, count in counts.items() if ngram[:-1] == suffix[:-1]
        ]
        if not successor_counts:
            return lower_order_prob
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        discounted_count = max(counts[suffix] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * lower_order_prob
        ) / sum(successor_counts)

    padded = f"   {SENTENCE} "
    expected = reference_probability(
        Counter(padded[i : i + 4] for i in range(len(padded) - 3)), query
    )
    actual = np.exp2(-model.bits(np.array([gram(query)], np.uint64)))[0]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_held_out_documents_are_classified_correctly_and_accepted(
    spark, small_tables, corpus
):
    predictions = (
        document_languages(spark, small_tables)
        .join(corpus, "doc_id")
        .filter("held_out")
    )
    rows = predictions.select("lang", "lang_pred", "score", "rejected").collect()
    assert len(rows) > 200
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.02
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(corpus):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled = corpus.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    first, second = (
        with_language(corpus, fit_on_training_split(df)).select("doc_id", "language.*")
        for df in (corpus, mislabelled.repartition(3))
    )
    assert_rows(first, to_sorted_tuples(second))


def test_rejects_unknown_languages_and_texts_without_letters(spark, corpus):
    english = corpus.filter("lang = 'en' AND n_chars > 2000").first().text
    # Synthetic gibberish.
    noise = "".join(random.Random(1).choices("qwxzkjvbp ", k=400))
    rows = [
        (1, english * 1000),
        (2, noise),
        (3, "совсем другой язык " * 9),
        (4, "12 + 30 = 42"),
    ]
    models = fit_language_models(corpus, max_grams=20_000)
    result = (
        with_language(documents(spark, rows + EDGE_CASE_DOCUMENTS), models)
        .drop("text")
        .collect()
    )
    assert len(result) == len(rows + EDGE_CASE_DOCUMENTS)
    predictions = {row.doc_id: row.language for row in result}
    assert (predictions[1].lang, predictions[1].rejected) == ("en", False)
    assert all(
        predictions[doc_id].rejected and predictions[doc_id].lang != "und"
        for doc_id in (2, 3)
    )
    assert {predictions[doc_id] for doc_id in (4, 900, 901, 902)} == {
        ("und", 0.0, None, None, True)
    }


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([("same", "b"), ("same", "a"), (None, "c"), ("12", "d")], ("a", 0.5, False)),
        ([("same", None)], ("und", 0.0, True)),
    ],
)
def test_handles_tied_scores_and_unlabelled_corpus(spark, examples, expected):
    models = fit_language_models(
        spark.createDataFrame(examples, "text string, lang string")
    )
    language = with_language(documents(spark, [(1, "same")]), models).first().language
    assert (language.lang, language.score, language.rejected) == expected
