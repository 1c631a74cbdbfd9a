"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and BPE.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including
any extra ones, and empty input produces empty output. See the operators' docstrings for how
nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from offblock.llm.columns import document_key, unique_column_name, id_sort_key
from offblock.llm.decontamination import with_benchmark_hits
from offblock.llm.language_id import with_language
from offblock.llm.line_dedup import with_unique_lines
from offblock.llm.queries import default_codec, fit_on_training_split, token_round_trip
from offblock.llm.simhash import group_by_simhash
from offblock.scratch import IterationCheckpointer
from offblock.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, such as null text or text with no letters."""
    language_col = unique_column_name(docs, "language")
    classified_df = with_language(docs, fit_on_training_split(docs), language_col)
    return classified_df.filter(~col(language_col).rejected).drop(language_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and update ``n_chars``.

    All rows are kept, even if no lines remain. Rows with no lines removed are unchanged,
    including those with null text.
    """
    lines_col = unique_column_name(docs, "lines")
    lines = col(lines_col)
    is_unchanged = size(lines.dropped) == 0
    updates = {
        "text": when(is_unchanged, col("text")).otherwise(lines.text),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length(lines.text)),
    }
    return with_unique_lines(docs, lines_col).withColumns(updates).drop(lines_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Ties on id are broken by a content hash, and exactly one row is kept even among exact
    duplicates. Null and empty texts form one group.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    canonical_keys_df = (
        group_by_simhash(docs)
        .groupBy("group")
        .agg(F.min(struct(id_sort_key().alias("id"), "text_hash")).alias(key_col))
        .select(key_col)
    )
    metadata_json = to_json(
        struct(*(docs[name] for name in docs.columns if name != "text"))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(metadata_json))
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(canonical_keys_df, key_col)
        .drop(key_col, rank_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null texts are kept."""
    hits_col = unique_column_name(docs, "hits")
    hits_df = with_benchmark_hits(
        docs, read_table(spark, sf_dir, "benchmark"), hits_col
    )
    return hits_df.filter(col(hits_col).n_hit == 0).drop(hits_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each text's token ``ids`` and a digest of the decoded text; nulls have no tokens."""
    return token_round_trip(docs, default_codec(), with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
