"""Test cover trees and embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest

from offblock.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, find_similar_pairs
from offblock.llm.embedding_dedup import group_similar_embeddings, similar_pairs
from tests.llm.support import groups, with_clashing_columns
from tests.support import assert_rows


def make_clustered_vectors(count, dimensions, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 1e-7, 0.14, 1], (count, 1)
    )
    return (centres + noise).astype(np.float32).astype(np.float64)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return with_clashing_columns(df.coalesce(3))


@pytest.mark.parametrize("dimensions", [1, 3, 64])
@pytest.mark.parametrize("min_cosine", [0.98, -0.5])
def test_traversal_finds_each_similar_pair_once(dimensions, min_cosine):
    left, right = np.split(
        l2_normalize(make_clustered_vectors(700, dimensions, 1)), [400]
    )
    batches = find_similar_pairs(CoverTree(left), CoverTree(right), min_cosine)
    pairs = [
        pair
        for left_idx, right_idx, _ in batches
        for pair in np.column_stack([left_idx, right_idx]).tolist()
    ]
    assert sorted(pairs) == np.argwhere(left @ right.T >= min_cosine).tolist()


def test_tree_levels_are_nested_and_radii_halve():
    tree = CoverTree(l2_normalize(make_clustered_vectors(500, 3, 2)))
    level, radius = np.zeros(1, np.intp), 2.0
    while not tree.is_leaf[level].all():
        assert tree.radii[level].max() <= radius + DISTANCE_TOLERANCE
        assert set(tree.centres[level]) <= set(tree.centres[tree.below(level)])
        level, radius = tree.below(level), radius / 2
    assert sorted(tree.centres[level]) == list(range(500))


@pytest.mark.parametrize(("dimensions", "piece_vectors"), [(64, 2048), (4, 16)])
def test_groups_and_pairs_match_brute_force(spark, dimensions, piece_vectors):
    vectors = make_clustered_vectors(500, dimensions, 3)
    labels = np.arange(500) % 5 // 4
    df = embeddings(
        spark, list(zip(range(500), vectors.tolist(), labels.tolist(), strict=True))
    )
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    adjacency = (cosines >= 0.98) & (labels == labels[:, None])
    component_ids = [
        min(group) for group in groups(500, np.argwhere(adjacency).tolist())
    ]
    expected = zip(
        range(500), (adjacency.sum(axis=1) - 1).tolist(), component_ids, strict=True
    )
    assert_rows(group_similar_embeddings(df, piece_vectors=piece_vectors), expected)

    canonical_ids = set(
        np.unique(np.column_stack([vectors, labels]), axis=0, return_index=True)[1]
    )
    pairs = [
        pair
        for pair in np.argwhere(np.triu(adjacency, 1)).tolist()
        if canonical_ids.issuperset(pair)
    ]
    actual = similar_pairs(df, piece_vectors=piece_vectors)
    assert_rows(
        actual, [(left, right, float(cosines[left, right])) for left, right in pairs]
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    unmatched = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    matched = [(30, [1.0, 0.0], 1)] * 2 + [(None, [1e38, 1.0], 1), (31, [1.0, -0.0], 1)]
    expected = [(row[0], 0, row[0]) for row in unmatched] + [
        (row[0], 3, 30) for row in matched
    ]
    assert_rows(
        group_similar_embeddings(embeddings(spark, unmatched + matched)), expected
    )
