"""Test the corpus pipeline stages individually and end to end."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CLASHING_NAMES, EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    full_rows = [
        (doc_id, text, text and "en", None, len(text) if text else None)
        for doc_id, text in rows
    ]
    return with_clashing_columns(spark.createDataFrame(full_rows, SCHEMA).coalesce(2))


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.keep_known_languages, [-5, 1, 903, 903, 903, None]),
        (
            corpus_pipeline.drop_repeated_lines,
            [-5, 1, 900, 901, 902, 903, 903, 903, None, None],
        ),
        (corpus_pipeline.drop_near_duplicates, [-5, 1, 900, 903, 903, None]),
        (
            corpus_pipeline.drop_contaminated,
            [-5, 1, 900, 901, 902, 903, 903, 903, None, None],
        ),
    ],
)
def test_stages_handle_edge_cases_and_preserve_schema(
    spark, small_tables, stage, kept_ids
):
    docs = table(spark, [*EDGE_CASE_DOCUMENTS, (1, "a very long text\n" * 100_000)])
    result = stage(spark, docs, small_tables)
    assert result.dtypes == docs.dtypes
    extra_values = ["extra"] * len(CLASHING_NAMES)
    assert_rows(
        result.select("doc_id", *CLASHING_NAMES),
        [(doc_id, *extra_values) for doc_id in kept_ids],
    )


def test_line_dedup_updates_text_and_char_count(spark, small_tables):
    rows = [
        (1, "a shared line"),
        (2, "ünique\nA shared line"),
        (3, "a shared line"),
        (4, None),
    ]
    result = corpus_pipeline.drop_repeated_lines(
        spark, table(spark, rows), small_tables
    )
    expected = [(1, "a shared line", 13), (2, "ünique", 6), (3, "", 0), (4, None, None)]
    assert_rows(result.select("doc_id", "text", "n_chars"), expected)


def test_pipeline_applies_all_filters_before_tokenization(
    spark, small_tables, tmp_path
):
    corpus = pq.read_table(f"{small_tables}/documents.parquet")
    english = [row["text"] for row in corpus.to_pylist() if row["lang"] == "en"]
    words = [word for word in " ".join(english).split() if word.isalpha()][::-1]
    clean, other_clean, contaminated = (
        " ".join(words[i : i + 3000]) for i in (0, 20_000, 40_000)
    )
    injected_docs = {
        -6: clean,
        -5: f"{clean} the",
        -4: f"{other_clean}\n{clean}",
        -3: contaminated,
        -2: "совсем другой язык " * 20,
    }
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()]
    docs = pa.concat_tables([corpus, pa.Table.from_pylist(rows, corpus.schema)])
    pq.write_table(docs, tmp_path / "documents.parquet")
    benchmark = pa.table({"item_id": [1], "text": [contaminated[500:700]]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (clean, other_clean)
    ]
    actual = result.filter("doc_id < 0").select("doc_id", "decoded_sha256")
    assert_rows(actual, zip([-6, -4], digests, strict=True))
    assert 0.85 * len(corpus) < result.count() < len(corpus)
