"""Detect near-duplicate texts using SimHash fingerprints and an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has posting lists keyed by byte position and value. Within a list, pairs with fewer matching
bytes than that minimum are pruned, and the rest are verified by exact Hamming distance.

A single-byte posting list would hold 1/256 of the corpus, so the index stores intersections of
``key_bytes`` such lists, and only for positions where a pair's first matching bytes can occur.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from offblock.llm.components import label_components, union_sets
from offblock.llm.tasks import (
    Batches,
    map_batches,
    make_text_udf,
    run_starts,
    rebatch_by_group,
)
from offblock.llm.words import WHITESPACE_LOWER_TABLE, TokenizedTexts
from offblock.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
KEY_BYTES = 3
ENTRIES_PER_CHUNK = 2048

_SEED = 42
_POSTINGS_PER_BATCH = 200_000
_SAMPLES_PER_CHUNK = 32
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles, counts = TokenizedTexts(texts, WHITESPACE_LOWER_TABLE).shingles(
        shingle_words
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8"
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _build_postings(nodes: DataFrame, max_distance: int, key_bytes: int) -> DataFrame:
    """Return one row per fingerprint and posting list, keyed by byte positions and values."""
    masks = [
        int.from_bytes(
            [255 * (byte in positions) for byte in range(8)], "little", signed=True
        )
        for positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]
    list_ids = [
        xxhash64(lit(mask), col("node").bitwiseAND(lit(mask))) for mask in masks
    ]
    return nodes.select("node", explode(array(*list_ids)).alias("list"))


def _build_tiled_index(
    nodes: DataFrame, max_distance: int, key_bytes: int, chunk_size: int
) -> DataFrame:
    """Build the index, splitting each long posting list into one tile per pair of chunks.

    List sizes are estimated from a sample, which affects where a pair is compared but not recall.
    """
    sample_modulus = max(1, chunk_size // _SAMPLES_PER_CHUNK)
    sample = nodes.filter(pmod(F.hash("node"), lit(sample_modulus)) == 0)
    long_lists = (
        _build_postings(sample, max_distance, key_bytes)
        .groupBy("list")
        .agg(ceil(count("*") * sample_modulus / chunk_size).alias("pieces"))
        .filter("pieces > 1")
    )
    chunk = pmod(xxhash64("node"), col("pieces"))
    other_chunks = array_remove(sequence(lit(0), col("pieces") - 1), chunk)
    tiles = transform(
        other_chunks,
        lambda other: xxhash64("list", least(chunk, other), greatest(chunk, other)),
    )
    list_ids = when(col("pieces").isNull(), array("list")).otherwise(tiles)
    index = _build_postings(nodes, max_distance, key_bytes).join(
        materialize(long_lists), "list", "left"
    )
    return index.select("node", explode(list_ids).alias("list"))


def _find_near_duplicate_pairs(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near-duplicate pairs within each posting list, one offset at a time."""
    left = np.flatnonzero(list_ids[1:] == list_ids[:-1])
    offset = 1
    while len(left):
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= 8 - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield verified, verified + offset
        offset += 1
        left = left[left + offset < len(list_ids)]
        left = left[list_ids[left] == list_ids[left + offset]]


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_bytes: int = KEY_BYTES,
    chunk_size: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Return ``(left, right)`` edges that connect distinct near-duplicate fingerprints (``node``).

    Each task reduces its pairs to a spanning forest, so a dense component yields few rows.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be 0 to 7, or close fingerprints need share no byte"
        )

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return run_starts(batch["list"].to_numpy())[1:]

    def build_edges(batches: Batches) -> Batches:
        for postings in rebatch_by_group(
            batches, find_group_starts, _POSTINGS_PER_BATCH
        ):
            list_ids = postings["list"].to_numpy()
            fingerprints = postings["node"].to_numpy()
            node_ids, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(node_ids))
            for left, right in _find_near_duplicate_pairs(
                list_ids, fingerprints.view(np.uint64), max_distance
            ):
                union_sets(roots, node_indices[left], node_indices[right])
            is_child = roots != np.arange(len(node_ids))
            yield pa.record_batch(
                {"left": node_ids[is_child], "right": node_ids[roots[is_child]]}
            )

    index = _build_tiled_index(
        nodes, max_distance, min(key_bytes, 8 - max_distance), chunk_size
    )
    sorted_index = index.repartition("list").sortWithinPartitions("list")
    return map_batches(sorted_index, build_edges, "left long, right long")


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key_bytes: int = KEY_BYTES,
    chunk_size: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text, to distinguish rows with the same
    id), the 64-bit ``fingerprint``, and the component's minimum fingerprint and id as ``group`` and
    ``component_id``.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in over
    half of the shingles' XXH64 hashes, so a tie gives 0. Null and empty texts have fingerprint 0
    and are matched like any other. Rows are grouped by text regardless of id, and a group with only
    null ids has a null ``component_id``. ``key_bytes`` and ``chunk_size`` (the size above which a
    posting list is split across tasks) affect performance but not the result.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
    )
    fingerprints = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            fingerprint_udf("text").alias("node"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_fingerprint_edges(nodes, max_distance, key_bytes, chunk_size)
    return fingerprints.join(label_components(nodes, edges), "node").selectExpr(
        "doc_id", "text_hash", "node AS fingerprint", "root AS group", "component_id"
    )
