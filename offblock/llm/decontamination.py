"""Detect benchmark passages in documents to prevent training data contamination."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_union,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from offblock.llm.columns import unique_column_name, null_to_empty
from offblock.llm.tasks import make_text_udf, struct_array
from offblock.llm.words import NON_ALNUM_LOWER_TABLE, TokenizedTexts
from offblock.llm.wu_manber import WuManber
from offblock.scratch import IterationCheckpointer

WINDOW_WORDS = 10

# The search tables are about 40 times the size of the item texts.
PART_BYTES = 2 << 20

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _BenchmarkIndex:
    """A search index over the word n-grams of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        ngrams, counts = TokenizedTexts(items["text"], NON_ALNUM_LOWER_TABLE).shingles(
            window_words
        )
        item_indices = np.repeat(np.arange(len(items)), counts).tolist()
        self.item_ids = items["item_id"].to_pylist()
        self.id_type = items["item_id"].type
        self.items_of = defaultdict(list)
        for ngram, item_idx in zip(ngrams, item_indices, strict=True):
            self.items_of[b" %b " % ngram].append(item_idx)
        self.matcher = WuManber(self.items_of)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NON_ALNUM_LOWER_TABLE)
        matches = self.matcher.find(words.buffer)
        starts = words.gaps.searchsorted([offset for offset, _ in matches])
        spans = defaultdict(list)
        matched_ids = defaultdict(set)
        locations = zip(
            matches, starts.tolist(), words.text_of(starts).tolist(), strict=True
        )
        for (_, ngram), first_word, text_idx in locations:
            start = first_word - int(words.bounds[text_idx])
            end = start + ngram.count(b" ") - 1
            if end > words.counts[text_idx]:
                continue
            matched_ids[text_idx].update(
                self.item_ids[item_idx] for item_idx in self.items_of[ngram]
            )
            if spans[text_idx] and start <= spans[text_idx][-1]["end"]:
                spans[text_idx][-1]["end"] = max(end, spans[text_idx][-1]["end"])
            else:
                spans[text_idx].append({"start": start, "end": end})
        text_indices = range(len(texts))
        return struct_array(
            n_words=words.counts,
            spans=pa.array([spans[i] for i in text_indices], _SPANS_TYPE),
            item_ids=pa.array(
                [list(matched_ids[i]) for i in text_indices], pa.list_(self.id_type)
            ),
        )


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more hash partitions of about ``part_bytes`` each."""
    items = benchmark.select("item_id", null_to_empty("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_parts = total_bytes // part_bytes + 1
    for part in range(num_parts):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part
        ).toArrow()


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        word_count = acc.words + end - greatest(acc.end, span.start)
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("end")), add_span
    ).words


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    output: str = "hits",
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a struct of each ``text``'s overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item. The
    struct holds ``n_words``; ``spans``, the word ranges matched by n-grams (end exclusive);
    ``n_hit``, the number of words in those spans; and the sorted, distinct matching ``item_ids``.

    Null and empty texts have no words in either input. Items that share an id count as one, and an
    item with a null id is matched but omitted from ``item_ids``.

    Documents are never shuffled. The benchmark is sized and broadcast in parts of about
    ``part_bytes``; each additional part costs another pass over a checkpoint of the documents.
    """
    spark = docs.sparkSession
    checkpointer = IterationCheckpointer()
    part_col = unique_column_name(docs, f"{output}_part")
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    hits_schema = f"n_words long, spans array<struct<start: long, end: long>>, item_ids array<{id_type}>"

    def find_hits(items: pa.Table) -> Column:
        broadcast_index = spark.sparkContext.broadcast(
            _BenchmarkIndex(items, window_words)
        )
        return make_text_udf(
            spark, lambda texts: broadcast_index.value(texts), hits_schema
        )("text")

    parts = _parts(benchmark, part_bytes)
    hits = col(output)
    part_hits = col(part_col)
    docs = docs.withColumn(output, find_hits(next(parts)))
    for items in parts:
        merged = hits.withField("spans", concat(hits.spans, part_hits.spans))
        merged = merged.withField(
            "item_ids", array_union(hits.item_ids, part_hits.item_ids)
        )
        with_part_hits = checkpointer.advance(docs).withColumn(
            part_col, find_hits(items)
        )
        docs = with_part_hits.withColumn(output, merged).drop(part_col)
    spans = sort_array(hits.spans)
    summary = struct(
        hits.n_words.alias("n_words"),
        spans.alias("spans"),
        _count_covered_words(spans).alias("n_hit"),
        sort_array(array_compact(hits.item_ids)).alias("item_ids"),
    )
    return docs.withColumn(output, summary)
