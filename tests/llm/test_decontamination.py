"""Test multi-pattern search and benchmark hit detection against brute-force matching."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.decontamination import with_benchmark_hits
from offblock.llm.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    get_physical_plan,
    random_text,
)
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


@given(
    st.randoms(use_true_random=True),
    st.integers(0, 3000),
    st.sampled_from([b"a", b"ab\0"]),
)
def test_search_finds_every_occurrence(rng, size, alphabet):
    buffer = bytes(rng.choices(alphabet, k=size))
    starts = [rng.randrange(size + 1) for _ in range(8)]
    patterns = {buffer[i : i + rng.choice([1, 2, 5, 9, 20, 90])] for i in starts} - {
        b""
    }
    patterns.add(b"absent")
    expected = [
        (i, p) for i in range(size) for p in sorted(patterns) if buffer.startswith(p, i)
    ]
    assert WuManber(patterns).find(buffer) == expected


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def reference_hits(text, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        for i in range(max(len(item_words) - 9, 1) if item_words else 0):
            item_ids_by_ngram.setdefault(tuple(item_words[i : i + 10]), set()).add(
                item_id
            )
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for ngram_size in set(map(len, item_ids_by_ngram)):
        for i in range(len(words) - ngram_size + 1):
            if (ngram := tuple(words[i : i + ngram_size])) in item_ids_by_ngram:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids |= item_ids_by_ngram[ngram]
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_hits_match_brute_force(spark, part_bytes):
    rng = random.Random(3)
    items = [
        (item_id, random_text(rng, rng.choice([3, 9, 10, 11, 40])))
        for item_id in range(20)
    ]
    excerpts = [
        text.split()[rng.randrange(2) :] for _, text in rng.choices(items, k=80)
    ]
    texts = [
        f"{random_text(rng, 5)}! {',  '.join(excerpt).upper()}_{items[1][1]}"
        for excerpt in excerpts
    ]
    texts += ["ends in alpha beta", "gamma starts", "xalpha beta gamma", "äöü"]
    texts.append(f"{random_text(rng, 150_000)} alpha beta gamma")
    items += [
        (20, None),
        (21, "?!"),
        (22, "Alpha-Beta gamma"),
        (23, "ÄÖÜ"),
        (None, "second line"),
    ]
    items += [items[0], (24, items[1][1]), (2, "another text")]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    result = with_benchmark_hits(
        documents(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        part_bytes=part_bytes,
    )
    assert "Exchange" not in get_physical_plan(result)
    assert_rows(
        result.select("doc_id", "hits.n_words", "hits.n_hit", "hits.item_ids"),
        [(doc_id, *reference_hits(text, items)) for doc_id, text in rows],
    )


def test_empty_benchmark_produces_no_hits(spark):
    docs = documents(spark, [(1, "one two")])
    result = with_benchmark_hits(docs, spark.createDataFrame([], ITEM_SCHEMA))
    assert_rows(result.select("hits.*"), [(2, [], 0, [])])
