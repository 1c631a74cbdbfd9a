"""Test the FM-index and substring deduplication against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.fm_index import FMIndex, WaveletTree
from offblock.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    id_order,
    get_physical_plan,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_rows


@given(st.lists(st.integers(0, 20), min_size=1, max_size=200), st.data())
def test_wavelet_tree_ranks(symbols, data):
    symbol = data.draw(st.integers(0, max(symbols)))
    positions = np.arange(len(symbols) + 1)
    tree = WaveletTree(np.array(symbols))
    actual = tree.sorted_position(np.full_like(positions, symbol), positions)
    num_smaller = sum(other < symbol for other in symbols)
    assert actual.tolist() == [
        num_smaller + symbols[:i].count(symbol) for i in positions
    ]


@given(
    st.lists(st.integers(1, 3), max_size=120),
    st.lists(st.sampled_from([1, 1, 2, 2, 3, 9]), min_size=1, max_size=40),
    st.integers(1, 9),
    st.integers(1, 2),
)
def test_matching_statistics_agree_with_brute_force(text, query, max_length, min_count):
    def meets_min_count(pattern):
        return (
            sum(text[i : i + len(pattern)] == pattern for i in range(len(text)))
            >= min_count
        )

    ends = np.arange(1, len(query) + 1)
    index = FMIndex(np.array([*text, 0]), max_length)
    lengths, _ = index.matching_statistics(np.array(query), ends, min_count)
    assert lengths.tolist() == [
        sum(
            meets_min_count(query[end - size : end])
            for size in range(1, min(end, max_length) + 1)
        )
        for end in ends
    ]


def reference_dedup(rows, window):
    def enumerate_ngrams(text):
        words = split_on_whitespace(text)
        return enumerate(
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    first_seen = {}
    for doc_id, text in rows:
        for i, ngram in enumerate_ngrams(text):
            position = (id_order(doc_id), i)
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate_ngrams(text)
            if first_seen[ngram] < (id_order(doc_id), i)
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        words = split_on_whitespace(text)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


@pytest.mark.parametrize(
    ("window", "settings"),
    [(20, {}), (20, {"common_anchor": 3, "shard_bytes": 5000}), (5, {}), (1, {})],
)
def test_substring_dedup_matches_brute_force(spark, window, settings):
    rng = random.Random(9)
    passages = [
        random_text(rng, num_words).split() for num_words in (19, 20, 21, 60, 200)
    ]

    def sample_excerpt():
        return " ".join(rng.choice(passages)[rng.choice([0, 0, 1, 7]) :])

    texts = [
        f"{sample_excerpt()}\n{random_text(rng, 9)}  {sample_excerpt()}"
        for _ in range(80)
    ]
    texts += [
        "la " * 500,
        "a b c " * 90,
        random_text(rng, 3000, 2),
        " ".join(passages[3]).upper(),
    ]
    texts += [" ".join(f"same-head{rng.randrange(2)}same-tail" for _ in range(400))]
    texts += [f"{random_text(rng, 100_000)} {texts[0]}", *texts[:5]]
    ids = rng.sample(range(500), len(texts))
    rows = [*zip(ids, texts, strict=True), *EDGE_CASE_DOCUMENTS, (None, texts[1])]
    rows += [(-9, texts[2]), (-9, texts[2]), (-9, f"shifted {texts[2]}")]
    result = remove_repeated_passages(documents(spark, rows), window, **settings)
    assert_rows(result.drop("removed"), reference_dedup(rows, window))


def test_removed_ranges_are_reported(spark):
    rows = [(2, "a b c d x b c d"), (1, "a b c d")]
    result = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text", "removed"
    )
    ranges = [{"start": 0, "end": 4}, {"start": 5, "end": 8}]
    assert_rows(result, [(1, "a b c d", []), (2, "x", ranges)])


def test_shards_are_assigned_round_robin_and_shuffled_once(spark):
    plan = get_physical_plan(
        remove_repeated_passages(documents(spark, [(1, "la " * 50)]))
    )
    exchanges = [
        line for line in plan.splitlines() if "Exchange" in line and "shard#" in line
    ]
    assert len(exchanges) == 1
    assert "hashpartitioning" not in exchanges[0]
