"""Test SimHash clustering against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from offblock.llm.simhash import build_fingerprint_edges, group_by_simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    groups,
    id_order,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_rows


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text or ""))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_clusters(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return groups(len(fingerprints), edges)


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    originals = [random_text(rng, rng.choice([1, 3, 4, 5, 300])) for _ in range(25)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randrange(4))}"
        for _ in range(120)
    ]
    texts += [text.upper().replace(" ", "\n ") for text in originals] + [
        random_text(rng, 70_000)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    fingerprints = [fingerprint(text) for _, text in rows]
    expected = [
        (
            doc_id,
            to_signed_int64(simhash),
            min((rows[member][0] for member in cluster), key=id_order),
        )
        for (doc_id, _), simhash, cluster in zip(
            rows, fingerprints, reference_clusters(fingerprints, 4), strict=True
        )
    ]
    result = group_by_simhash(documents(spark, rows))
    assert_rows(result.select("doc_id", "fingerprint", "component_id"), expected)


@pytest.mark.parametrize(
    ("distance", "key_bytes", "piece_entries"),
    [(4, 3, 2048), (4, 4, 2048), (4, 1, 8), (7, 3, 2048), (0, 3, 8)],
)
def test_edges_connect_near_duplicates_regardless_of_bit_positions(
    spark, distance, key_bytes, piece_entries
):
    rng, fingerprints = random.Random(distance), set()
    for num_flips in (distance, distance + 1):
        for changed_bytes in combinations(range(8), num_flips):
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes),
            }
    fingerprints = sorted(fingerprints | {rng.getrandbits(20) for _ in range(80)})
    index_by_node = {to_signed_int64(value): i for i, value in enumerate(fingerprints)}
    nodes = spark.createDataFrame(
        [(node,) for node in index_by_node], "node long"
    ).coalesce(2)
    edges = build_fingerprint_edges(nodes, distance, key_bytes, piece_entries).collect()
    actual = groups(
        len(fingerprints),
        [(index_by_node[left], index_by_node[right]) for left, right in edges],
    )
    assert actual == reference_clusters(fingerprints, distance)


def test_rejects_max_distance_too_large_to_guarantee_matching_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        build_fingerprint_edges(spark.range(1).toDF("node"), max_distance=8)
