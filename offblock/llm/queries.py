"""Queries that run each corpus operator on its full table and reduce large outputs to digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from offblock.llm.bpe import BytePairCodec
from offblock.llm.decontamination import with_benchmark_hits
from offblock.llm.embedding_dedup import group_similar_embeddings
from offblock.llm.html_extraction import fit_labeller, with_article
from offblock.llm.language_id import LanguageModels, fit_language_models, with_language
from offblock.llm.line_dedup import with_unique_lines
from offblock.llm.pii import with_pii_redaction
from offblock.llm.simhash import group_by_simhash
from offblock.llm.substring_dedup import remove_repeated_passages
from offblock.llm.url_filter import Rule, classify_urls
from offblock.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
BASE_PII_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_on_training_split(docs: DataFrame) -> LanguageModels:
    """Fit language models, excluding the 25% of documents held out for testing."""
    return fit_language_models(docs.filter(~_is_held_out()))


def default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50k-vocabulary codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_round_trip(
    docs: DataFrame, codec: BytePairCodec, with_ids: bool = False
) -> DataFrame:
    """Return each text's token count and digests of its token ids and decoded text."""
    encoded = codec.encode(docs).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": _sha256(btrim(to_json("ids"), lit("[]"))),
        }
    )
    summary_cols = ["doc_id", "n_tokens", "ids_sha256"]
    token_cols = ["ids"] if with_ids else []
    decoded = codec.decode(encoded, keep=[*summary_cols, *token_cols])
    return decoded.select(
        *summary_cols, _sha256("text").alias("decoded_sha256"), *token_cols
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return with_article(pages, fit_labeller(pages)).select(
        "page_id",
        "url",
        "article.text",
        length("article.text").cast("long").alias("n_chars"),
        "article.n_blocks",
        "article.n_kept",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return with_language(docs, fit_on_training_split(docs)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.cross_entropy",
        "language.rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    item_ids = sort_array(col("hits.item_ids").cast("array<string>"))
    return with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        size(item_ids).cast("long").alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        (col("hits.n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return counts and a digest of each remaining text."""
    return with_unique_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "lines.n_lines",
        size("lines.dropped").cast("long").alias("n_dropped"),
        _sha256("lines.text").alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts of the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    pii_df = with_pii_redaction(read_table(spark, data_dir, "documents"))
    return pii_df.select("doc_id", "personal_data.spans").select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        _sha256(format_spans(filter_spans(*BASE_PII_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids, decode it again, and summarize the round trip."""
    return token_round_trip(
        read_table(spark, data_dir, "documents"), default_codec(tokenizer_dir)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or its host's links."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and group, and flag the representative of each group."""
    groups = group_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages seen earlier; return word counts and a digest of each remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )
