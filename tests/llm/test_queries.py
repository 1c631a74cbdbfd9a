"""Test the full-table queries against their reference SQL and on empty tables."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from offblock.llm import queries, queries_sql
from tests.support import assert_matches_sql, assert_rows, append_table_file

STATEMENTS = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicate_embeddings: queries_sql.NEAR_DUPLICATE_EMBEDDINGS,
}
TOKEN_COLUMNS = "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
LEADING_COLUMNS = {
    queries.page_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.repeated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.document_tokens: TOKEN_COLUMNS,
    queries.near_duplicate_documents: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.near_duplicate_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,"
    "kept:boolean",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    corpus_pipeline.run: TOKEN_COLUMNS,
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_tables):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "embeddings", "benchmark"):
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_tables, query):
    assert_matches_sql(query(spark, small_tables), small_tables, STATEMENTS[query])


def test_spans_and_fingerprints_are_serialized_as_strings(spark, tmp_path):
    # The addresses and the account number are synthetic.
    texts = ["é 1.2.3.4@mail.test DE89370400440532013000", None]
    data_dir = append_table_file(
        tmp_path, "documents", pa.table({"doc_id": [1, 2], "text": texts})
    )
    base_spans = "email:2:19,ip:2:9"
    assert_rows(
        queries.personal_data(spark, data_dir),
        [
            (
                1,
                1,
                1,
                0,
                0,
                sha256(base_spans.encode()).hexdigest(),
                f"{base_spans},iban:20:42",
            ),
            (2, 0, 0, 0, 0, sha256().hexdigest(), ""),
        ],
    )
    assert_rows(
        queries.near_duplicate_documents(spark, data_dir),
        [
            (1, xxhash.xxh64_hexdigest(texts[0].lower().encode(), 42), 1),
            (2, "0" * 16, 2),
        ],
    )


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result = query(spark, empty_corpus)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert result.collect() == []
