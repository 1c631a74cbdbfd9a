"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from offblock.llm.bpe import BytePairCodec
from offblock.llm.queries import TOKENIZER_FILE, default_codec, token_round_trip
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    random_text,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.mark.parametrize("frequent_words", [0, 300, 100_000])
def test_encoding_matches_library_and_round_trips(spark, library, frequent_words):
    rng = random.Random(6)
    parts = [
        *"  \n\t\r\x1c\x85\u00a0\u2028'sS1²é日😀<|>.",
        "'ll",
        "the",
        "<|endoftext|>",
        "e\u0301",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1000)]
    rows = [
        *enumerate([*texts, random_text(rng, 250_000), "ab" * 20_000]),
        *EDGE_CASE_DOCUMENTS,
    ]
    codec = default_codec()
    encoded = codec.encode(documents(spark, rows), frequent_words=frequent_words)
    expected = library.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    assert_rows(
        encoded,
        [(row[0], tokens.ids) for row, tokens in zip(rows, expected, strict=True)],
    )
    assert_rows(codec.decode(encoded), [(doc_id, text or "") for doc_id, text in rows])


def test_pre_tokenization_matches_library_across_unicode(spark, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 16),
        0xE0041,
    ]
    texts = [
        "".join(
            f"a{char}1{char}.{char}"
            for char in map(chr, code_points[offset : offset + 4096])
        )
        for offset in range(0, len(code_points), 4096)
    ]
    docs = documents(spark, enumerate(texts))
    for text, words in docs.select("text", default_codec().words(docs.text)).collect():
        spans = library.pre_tokenizer.pre_tokenize_str(text)
        assert words == [text[start:end] for _, (start, end) in spans]


def test_decoding_arbitrary_ids_matches_library(spark, library):
    rng = random.Random(7)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=i % 9) for i in range(500)
    ]
    rows = [*enumerate(id_lists), (500, None), (501, [None, 64])]
    decoded = default_codec().decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(decoded)
    expected = library.decode_batch([*id_lists, [], [64]], skip_special_tokens=False)
    assert_rows(decoded, enumerate(expected))


def test_round_trip_reports_token_counts_and_digests(spark, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(text or ""),
            )
        )
    assert_rows(
        token_round_trip(documents(spark, EDGE_CASE_DOCUMENTS), default_codec()),
        expected,
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
