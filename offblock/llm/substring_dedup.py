"""Remove passages that occur earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content:

1. Each window of words has an anchor (minimizer): its n-gram with the smallest hash. Identical
   windows have the same anchor, and consecutive windows that share an anchor form a segment.
2. A segment whose anchor is unique in the corpus has no duplicates. The rest are sharded by anchor.
   To avoid skew, windows with a very frequent anchor are sharded individually by their own hash.
3. Each shard indexes its distinct segments and queries the index with them. Matching statistics
   that reach the window length identify the duplicate intervals and their first occurrences.
4. The intervals are applied to the documents, whose texts are stored once and never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, struct, when, xxhash64

from offblock.llm.blocks import BlockTable, short_lived_shuffles
from offblock.llm.columns import id_sort_key, null_to_empty
from offblock.llm.fm_index import FMIndex
from offblock.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    get_shuffle_partitions,
    struct_array,
    slice_texts,
)
from offblock.llm.words import WHITESPACE_TABLE, TokenizedTexts, mix64
from offblock.scratch import materialize, staged

WINDOW_WORDS = 20
SHARD_BYTES = 2 << 20
COMMON_ANCHOR_THRESHOLD = 1000

_POSITION_MASK = np.uint64((1 << 32) - 1)
_ANCHOR_MASK = np.uint64((1 << 48) - 1)
_SEGMENTS_PER_BATCH = 100_000
_SEPARATOR = 0
_SEGMENT_SCHEMA = (
    "address long, id long, start int, anchor long, digest binary, text binary"
)
_INTERVAL_SCHEMA = (
    "digest binary, offset long, windows long, source_id long, source_start long"
)


def _find_anchored_segments(
    texts: pa.Array, addresses: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the ``anchor``, start position and number of ``windows`` of each segment."""
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    anchor_words = (2 * window + 4) // 5
    hashes = np.concatenate([words.rough_hashes(), np.zeros(window, np.uint64)])
    ngram_hashes = np.zeros(len(hashes) - anchor_words + 1, np.uint64)
    for i in range(anchor_words):
        ngram_hashes = (
            ngram_hashes * np.uint64(1_000_003) + hashes[i : i + len(ngram_hashes)]
        )
    ngram_hashes = mix64(ngram_hashes)

    # Pack the position into the low bits so the sliding minimum also gives the leftmost argmin.
    minima = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    anchor_pos = (minima[starts] & _POSITION_MASK).view(np.int64)
    segment_offsets = run_starts(anchor_pos)
    text_idx = words.text_of(starts[segment_offsets])
    return pa.record_batch(
        {
            "anchor": (ngram_hashes[anchor_pos[segment_offsets]] & _ANCHOR_MASK).view(
                np.int64
            ),
            "address": addresses[text_idx],
            "start": (starts[segment_offsets] - words.bounds[text_idx]).astype(
                np.int32
            ),
            "windows": np.diff(segment_offsets, append=len(starts)).astype(np.int32),
        }
    )


def _build_segment_rows(locations: pa.Table, phrases: list[bytes]) -> pa.Table:
    """Build segment rows with a text digest. Only the first of each duplicate keeps its text."""
    encoded = pa.array(phrases, pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_phrases = encoded.dictionary.to_pylist()
    digests = [xxhash.xxh3_128_digest(phrase) for phrase in distinct_phrases]
    content_hashes = np.frombuffer(b"".join(digests), np.int64)[::2]
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return pa.table(
        {
            **{name: locations[name] for name in ("address", "id", "start")},
            "anchor": pc.coalesce(locations["anchor"], pa.array(content_hashes[codes])),
            "digest": pa.array(digests, pa.binary()).take(codes),
            "text": encoded.dictionary.take(pa.array(codes, mask=~is_first)),
        }
    )


def _extract_segments(rows: pa.Table, candidates: pa.Table, window: int) -> pa.Table:
    """Extract candidate segments from a block, splitting those with a null anchor into windows."""
    words = TokenizedTexts(rows["text"], WHITESPACE_TABLE)
    is_common = candidates["anchor"].is_null().to_numpy()
    n_windows = candidates["windows"].to_numpy()
    repeats = np.where(is_common, n_windows, 1)
    indices = np.repeat(np.arange(len(candidates)), repeats)
    row = candidates["row"].to_numpy()[indices]
    start = concat_ranges(candidates["start"].to_numpy(), repeats)
    locations = pa.table(
        {
            "address": rows["address"].take(row),
            "id": rows["id"].take(row),
            "start": start.astype(np.int32),
            "anchor": candidates["anchor"].take(indices),
            "first_word": words.bounds[row] + start,
            "length": np.where(is_common, 1, n_windows)[indices] + window - 1,
        }
    ).sort_by([("id", "ascending"), ("start", "ascending")])
    tables = []
    for offset in range(0, len(locations) + 1, _SEGMENTS_PER_BATCH):
        batch = locations.slice(offset, _SEGMENTS_PER_BATCH)
        starts = batch["first_word"].to_numpy()
        tables.append(
            _build_segment_rows(
                batch, words.phrases(starts, starts + batch["length"].to_numpy())
            )
        )
    return pa.concat_tables(tables)


def _find_first_occurrences(segments: pa.Table, window: int) -> pa.Table:
    """Group each segment's windows into intervals by the location of their first occurrence."""
    words = TokenizedTexts(segments["text"], WHITESPACE_TABLE)
    tokens = np.insert(words.numbered() + 1, words.bounds[1:], _SEPARATOR)
    n_windows = words.counts - window + 1
    segment_idx = np.repeat(np.arange(len(segments)), n_windows)
    offset = concat_ranges(np.zeros_like(n_windows), n_windows)
    ends = words.bounds[segment_idx] + segment_idx + offset + window
    # Every segment matches itself in the index, so a duplicate needs at least two occurrences.
    lengths, rows = FMIndex(tokens, window).matching_statistics(
        tokens, ends, min_count=2
    )

    source_id = segments["id"].to_numpy()[segment_idx]
    source_start = segments["start"].to_numpy()[segment_idx] + offset
    matched = np.flatnonzero(lengths == window)
    matched = matched[
        np.lexsort((source_start[matched], source_id[matched], rows[matched]))
    ]
    group_starts = run_starts(rows[matched])
    earliest = np.repeat(
        matched[group_starts], np.diff(group_starts, append=len(matched))
    )
    source_id[matched], source_start[matched] = (
        source_id[earliest],
        source_start[earliest],
    )

    interval_starts = run_starts(segment_idx, source_id, source_start - offset)
    return pa.table(
        {
            "digest": segments["digest"].take(segment_idx[interval_starts]),
            "offset": offset[interval_starts],
            "windows": np.diff(interval_starts, append=len(segment_idx)),
            "source_id": source_id[interval_starts],
            "source_start": source_start[interval_starts],
        }
    )


def _remove_intervals(rows: pa.Table, intervals: pa.Table) -> pa.Table:
    words = TokenizedTexts(rows["text"], WHITESPACE_TABLE)
    first_word = words.bounds[intervals["row"].to_numpy()]
    size = len(words) + 1
    start_counts = np.bincount(
        first_word + intervals["start"].to_numpy(), minlength=size
    )
    end_counts = np.bincount(first_word + intervals["end"].to_numpy(), minlength=size)
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    removed = np.flatnonzero(is_removed)
    text_idx = words.text_of(removed)
    span_offsets = run_starts(text_idx, removed - np.arange(len(removed)))
    starts = removed[span_offsets] - words.bounds[text_idx[span_offsets]]
    spans = struct_array(
        start=starts, end=starts + np.diff(span_offsets, append=len(removed))
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": words.texts(~is_removed),
            "n_words": words.counts,
            "n_removed": np.bincount(text_idx, minlength=len(rows)),
            "removed": list_array(
                text_idx[span_offsets].searchsorted(np.arange(len(rows) + 1)), spans
            ),
        }
    )


def _find_candidate_segments(
    block_table: BlockTable, window: int, common_anchor: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""

    def find_segments(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                addresses = batch["address"][row_slice].to_numpy()
                yield _find_anchored_segments(
                    batch["text"][row_slice], addresses, window
                )

    texts = block_table.rows.select("address", "text")
    segments = map_batches(
        texts, find_segments, "anchor long, address long, start int, windows int"
    )
    with short_lived_shuffles(segments.sparkSession), staged(
        segments
    ) as staged_segments:
        repeated_anchors = materialize(
            staged_segments.groupBy("anchor").count().filter("count > 1")
        )
        candidates = staged_segments.join(repeated_anchors, "anchor").withColumn(
            "anchor", when(col("count") <= common_anchor, col("anchor"))
        )
        return materialize(
            block_table.revisit(
                candidates.drop("count"),
                lambda rows, spans: _extract_segments(rows, spans, window),
                _SEGMENT_SCHEMA,
            )
        )


def _find_repeated_intervals(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return ``address``, ``start`` and ``end`` of each run of windows that also occurs earlier."""
    segments_with_text = segments.filter(col("text").isNotNull()).drop("address")
    total_bytes = segments_with_text.agg(F.sum(length("text"))).first()[0] or 0
    # Assign shards evenly; hash partitioning would give some tasks several times the average load.
    n_partitions = get_shuffle_partitions(segments.sparkSession)
    n_shards = n_partitions * (total_bytes // (n_partitions * shard_bytes) + 1)
    distinct_segments = (
        segments_with_text.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(n_shards)).cast("int")
        )
        .repartitionById(n_partitions, "shard")
        .groupBy("shard", "digest")
        .agg(F.min(struct("id", "start", "text")).alias("earliest"))
        .select("shard", "digest", "earliest.*")
    )
    first_occurrences = distinct_segments.groupBy("shard").applyInArrow(
        lambda shard: _find_first_occurrences(shard, window), _INTERVAL_SCHEMA
    )
    start = col("start") + col("offset")
    return (
        segments.drop("text", "anchor")
        .join(first_occurrences, "digest")
        .withColumns({"start": start, "end": start + col("windows") + window - 1})
        .filter("source_id < id OR source_id = id AND source_start < start")
        .select("address", "start", "end")
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    common_anchor: int = COMMON_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or the same id and a smaller start.
    Windows are matched against the original input, and words are split on ASCII whitespace and
    compared exactly. Returns ``doc_id``, the remaining words joined by spaces as ``text``,
    ``n_words``, ``n_removed``, and the ``removed`` word ranges (end exclusive).

    A null or empty text has no words. Null ids sort last. Identical rows tie, so they are not
    deduplicated against each other. ``shard_bytes`` (the text size per index) and ``common_anchor``
    (the count above which an anchor's windows are spread across shards) do not affect the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id, id_sort_key(doc_id).alias("id"), null_to_empty("text").alias("text")
    )
    block_table = BlockTable(texts, "text")
    segments = _find_candidate_segments(block_table, window_words, common_anchor)
    return block_table.revisit(
        _find_repeated_intervals(segments, window_words, shard_bytes),
        _remove_intervals,
        "doc_id long, text string, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>",
    )
