"""Byte-level BPE encoding via a table of distinct words, and decoding via a vocabulary table.

Spark splits the texts into words, each distinct word is encoded once, and its token ids are joined
back to their original positions. Word frequencies are heavily skewed, so the join has two parts.
The most frequent words are broadcast and joined column-wise, so most positions need no shuffle.
The remaining words are shuffled without their documents, and their ids are inserted into the gaps.
"""

import json
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    flatten,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, pre_tokenizers

from offblock.llm.blocks import BlockTable, short_lived_shuffles
from offblock.llm.columns import null_to_empty
from offblock.llm.counting import top_k_by_count
from offblock.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    sizes_to_offsets,
    make_text_udf,
    release_memory,
    slice_by_size,
    rebatch_by_group,
)
from offblock.scratch import staged

MAX_FREQUENT_WORDS = 750_000
SAMPLE_DOCUMENTS = 40_000

_MAX_FREQUENT_WORD_BYTES = 32
_WORDS_PER_BATCH = 1_000_000
# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES = (range(0x80, 0xD800), range(0xE000, 0x40000))
# Bytes that map to themselves in a byte-level vocabulary.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


def _build_java_char_class(category: str) -> str:
    """Build a regex class for the tokenizer's Unicode category, with characters unknown to Java."""
    splitter = pre_tokenizers.Split(
        Regex(rf"\p{{{category}}}+"), "removed", invert=True
    )
    char_ranges = "".join(
        rf"\x{{{ord(run[0]):x}}}-\x{{{ord(run[-1]):x}}}"
        for plane in _LETTER_PLANES
        for run, _ in splitter.pre_tokenize_str("".join(map(chr, plane)))
    )
    return rf"\p{{{category}}}[\p{{Cn}}&&[{char_ranges}]]"


@lru_cache(maxsize=1)
def _build_word_pattern() -> str:
    letter = _build_java_char_class("L")
    digit = _build_java_char_class("N")
    space = r"\t-\r\x85\p{Z}"
    return (
        rf" ?[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?[{digit}]++| ?[^{space}{letter}{digit}]++"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _build_word_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack lists of token ids into binary values, which cuts their shuffle size to a quarter."""
    byte_offsets = pa.py_buffer((offsets * ids.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


def _unpack_token_ids(
    packed: pa.ChunkedArray, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and list offsets of a packed column."""
    packed = packed.combine_chunks()
    buffer = _concat_binary_lists(packed, np.array([0, len(packed)]))[0].as_buffer()
    sizes = pc.binary_length(packed).to_numpy() // id_type.itemsize
    return np.frombuffer(buffer, id_type), sizes_to_offsets(sizes)


def _concat_binary_lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(offsets, values.fill_null(b"")), b"")


def _encode_frequent_words(
    docs: pa.RecordBatch, lookup: pa.Table, id_type: np.dtype
) -> pa.RecordBatch:
    """Encode each document's ``words`` from the lookup table, recording unmatched words as gaps."""
    words = docs["words"].flatten()
    word_offsets = sizes_to_offsets(docs["words"].value_lengths().to_numpy())
    ids = lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()
    sizes = pc.binary_length(ids).fill_null(0).to_numpy() // id_type.itemsize
    gap_indices = np.flatnonzero(sizes == 0)
    token_offsets = sizes_to_offsets(sizes)
    gap_offsets = gap_indices.searchsorted(word_offsets)
    positions = token_offsets[gap_indices] - np.repeat(
        token_offsets[word_offsets[:-1]], np.diff(gap_offsets)
    )
    return pa.record_batch(
        {
            "kept": docs["kept"],
            "ids": _concat_binary_lists(ids, word_offsets),
            "gap_words": list_array(gap_offsets, words.take(gap_indices)),
            "gap_places": list_array(gap_offsets, positions.astype(np.int32)),
        }
    )


def _fill_missing_token_ids(
    rows: pa.Table, answers: pa.Table, id_type: np.dtype
) -> pa.Table:
    """Insert the token ids of each unmatched word at its recorded position in the document."""
    answers = answers.sort_by([("row", "ascending"), ("gap", "ascending")])
    known_ids, known_offsets = _unpack_token_ids(rows["ids"], id_type)
    missing_ids, missing_offsets = _unpack_token_ids(answers["ids"], id_type)
    row_indices = answers["row"].to_numpy()
    positions = (
        known_offsets[row_indices] + pc.list_flatten(rows["gap_places"]).to_numpy()
    )
    ids = np.insert(
        known_ids, np.repeat(positions, np.diff(missing_offsets)), missing_ids
    )
    offsets = (
        known_offsets
        + missing_offsets[row_indices.searchsorted(np.arange(len(rows) + 1))]
    )
    return pa.table(
        {"kept": rows["kept"], "ids": list_array(offsets, ids.astype(np.int32))}
    )


def _assemble_decoded_texts(batches: Batches) -> Batches:
    """Concatenate joined pieces in token order. A non-null ``document`` starts each document."""

    def find_document_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(
            batch["document"].is_valid().to_numpy(zero_copy_only=False)
        )

    for joined in rebatch_by_group(batches, find_document_starts, min_rows=1):
        passthrough, ids = joined["document"].drop_null().flatten()
        pieces = joined["piece"].take(pc.index_in(ids.flatten(), joined["id"]))
        encoded = _concat_binary_lists(
            pieces, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        texts = [text.decode(errors="replace") for text in encoded.to_pylist()]
        yield pa.record_batch(
            {"kept": passthrough, "text": pa.array(texts, pa.string())}
        )


def _passthrough_schema_ddl(rows: DataFrame, keep: Sequence[str]) -> str:
    return rows.select(struct(*keep).alias("kept")).schema.toNullable().toDDL()


class BytePairCodec:
    """Encodes and decodes DataFrames of text, matching ``tokenizers`` for the same JSON file.

    The file must describe a byte-level model without a normalizer or prefix space. Special tokens
    in a text are recognized and none are added; truncation and padding are not applied.
    """

    def __init__(self, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self._definition = tokenizer.to_str()
        self._vocabulary = tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(self._vocabulary.values()))
        config = json.loads(self._definition)
        self._specials = [token["content"] for token in config["added_tokens"]]
        expected_pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not expected_pre_tokenizer.items()
            <= (config["pre_tokenizer"] or {}).items()
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")

    def words(self, text: Column) -> Column:
        """Split a text into words without dropping characters. A special token is one word."""

        def split_plain(part: Column) -> Column:
            return regexp_extract_all(part, lit(_build_word_pattern()), 0)

        if not self._specials:
            return split_plain(text)
        longest_first = sorted(self._specials, key=len, reverse=True)
        special_pattern = "|".join(rf"\Q{token}\E" for token in longest_first)
        parts = zip_with(
            split(text, special_pattern),
            regexp_extract_all(text, lit(special_pattern), 0),
            lambda part, token: concat(split_plain(part), array_compact(array(token))),
        )
        return when(text.rlike(special_pattern), flatten(parts)).otherwise(
            split_plain(text)
        )

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        frequent_words: int = MAX_FREQUENT_WORDS,
        sample_documents: int = SAMPLE_DOCUMENTS,
    ) -> DataFrame:
        """Return the ``keep`` columns and the token ``ids`` of each full ``text``.

        Null or empty text yields no tokens. Rows are identified by position, so document ids may
        be duplicated or null. The broadcast table holds at most ``frequent_words`` words of up to
        32 bytes, selected from about ``sample_documents`` rows. Both only affect performance.
        """
        id_type = self._id_type
        passthrough_ddl = _passthrough_schema_ddl(docs, keep)
        encode_words = self._word_encoder(docs)
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
            self._frequent_words(docs, encode_words, frequent_words, sample_documents)
        )

        def join_frequent_words(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_by_size(
                    batch["words"].value_lengths(), _WORDS_PER_BATCH
                ):
                    yield _encode_frequent_words(
                        batch[chunk], broadcast_lookup.value, id_type
                    )
                    release_memory()

        pretokenized = docs.select(
            struct(*keep), self.words(null_to_empty("text"))
        ).toDF("kept", "words")
        partial_ddl = f"{passthrough_ddl}, ids binary, gap_words array<string>, gap_places array<int>"
        blocks = BlockTable(
            pretokenized, "ids", join_frequent_words, StructType.fromDDL(partial_ddl)
        )

        gaps = blocks.rows.select(
            "address", posexplode("gap_words").alias("gap", "word")
        )
        # Rebalancing co-locates equal words but still splits a partition skewed by a common word.
        by_word = gaps.hint("rebalance", "word").sortWithinPartitions("word")
        encoded_gaps = by_word.select(
            "address", "gap", encode_words("word").alias("ids")
        )
        fill_gaps = partial(_fill_missing_token_ids, id_type=id_type)
        return blocks.revisit(
            encoded_gaps, fill_gaps, f"{passthrough_ddl}, ids array<int>"
        ).select("kept.*", "ids")

    def decode(self, rows: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and the ``text`` decoded from ``ids``, without a shuffle.

        Special tokens are included in the output. Null and unknown ids are skipped, a null array
        decodes to an empty string, and invalid UTF-8 bytes become U+FFFD.
        """
        document = struct(struct(*keep).alias("kept"), "ids").alias("document")
        distinct_ids = rows.select(
            document, posexplode_outer(array_distinct("ids")).alias("nth", "id")
        )
        # The vocabulary is small, and a broadcast join keeps each document's rows contiguous.
        vocabulary = broadcast(rows.sparkSession.createDataFrame(self._pieces()))
        first_row_document = when(coalesce("nth", lit(0)) == 0, col("document")).alias(
            "document"
        )
        joined = distinct_ids.join(vocabulary, "id", "left").select(
            first_row_document, "id", "piece"
        )
        decoded = map_batches(
            joined,
            _assemble_decoded_texts,
            f"{_passthrough_schema_ddl(rows, keep)}, text string",
        )
        return decoded.select("kept.*", "text")

    def _pieces(self) -> pa.Table:
        """Map token ids to bytes. The vocabulary stores unprintable bytes as code points 256+."""
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = dict(enumerate(unprintable, 256))
        pieces = [
            (
                token.encode()
                if token in self._specials
                else token.translate(char_to_byte).encode("latin1")
            )
            for token in self._vocabulary
        ]
        return pa.table(
            {"id": pa.array(self._vocabulary.values(), pa.int32()), "piece": pieces}
        )

    def _word_encoder(self, docs: DataFrame) -> Callable[[str], Column]:
        """Build a UDF that maps words to packed ids, encoding each distinct word once per batch."""
        definition = docs.sparkSession.sparkContext.broadcast(self._definition)
        # Every task gets its own copy of this list, so no tokenizer outlives its task.
        id_type, tokenizer_cache = self._id_type, []

        def encode(words: pa.Array) -> pa.Array:
            if not tokenizer_cache:
                tokenizer_cache.append(_build_word_tokenizer(definition.value))
            dict_encoded = words.dictionary_encode()
            distinct = dict_encoded.dictionary.to_pylist()
            tokens = tokenizer_cache[0].encode(
                distinct, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(distinct) + 1))
            return _pack_token_ids(np.array(tokens.ids, id_type), offsets).take(
                dict_encoded.indices
            )

        return make_text_udf(docs.sparkSession, encode, "binary")

    def _frequent_words(
        self,
        docs: DataFrame,
        encode: Callable[[str], Column],
        limit: int,
        sample_documents: int,
    ) -> pa.Table:
        fraction = min(1.0, sample_documents / max(docs.count(), 1))
        sample = docs.select("text").sample(fraction=fraction, seed=0)
        counts = (
            sample.select(explode_outer(self.words(col("text"))).alias("word"))
            .filter(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        with short_lived_shuffles(docs.sparkSession), staged(counts) as staged_counts:
            top_words = top_k_by_count(staged_counts, "word", limit)
            return (
                top_words.select("word", encode("word").alias("ids"))
                .toArrow()
                .combine_chunks()
            )
