"""Vectorized word tokenization of text batches, backed by flat arrays."""

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.tasks import list_array, sizes_to_offsets, concat_ranges

_SPACE = ord(" ")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_ASCII_NON_ALNUM = bytes(
    code for code in range(128) if chr(code) not in ascii_letters + digits
)

# Byte translation tables that map word delimiters to spaces.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
NON_ALNUM_LOWER_TABLE = bytes.maketrans(
    _ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with a bijective (collision-free) mixing function."""
    values = values * _MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MULTIPLIER
    return values


def sliding_uint64(buffer: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding the end of the buffer."""
    return np.ndarray(len(buffer) + 1, "<u8", buffer + bytes(8), strides=1)


def first_bytes(values: np.ndarray, num_bytes) -> np.ndarray:
    """Mask ``sliding_uint64`` values to their first ``num_bytes`` bytes (at most eight)."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


class TokenizedTexts:
    """Tokenized texts packed into one ``buffer``, with exactly one space on each side of a word.

    Word ``n`` lies between the spaces at offsets ``gaps[n]`` and ``gaps[n + 1]``. Text ``t``
    consists of ``counts[t]`` words starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *encoded, b""]).translate(translation), np.uint8
        )
        is_word_byte = data != _SPACE
        is_delimiter = np.concatenate([[True], is_word_byte[:-1] & ~is_word_byte[1:]])
        packed = data[is_word_byte | is_delimiter]
        text_ends = sizes_to_offsets([len(text) + 1 for text in encoded])
        self.buffer = packed.tobytes()
        self.gaps = np.flatnonzero(packed == _SPACE)
        self.bounds = (
            np.searchsorted(np.flatnonzero(is_delimiter), text_ends, side="right") - 1
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.gaps) - 1

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each index range ``[start, stop)``."""
        buffer = self.buffer
        spans = zip(
            (self.gaps[starts] + 1).tolist(), self.gaps[stops].tolist(), strict=True
        )
        return [buffer[start:end] for start, end in spans]

    def shingles(self, length: int) -> tuple[list[bytes], np.ndarray]:
        """Return all shingles of ``length`` words and the shingle count per text.

        A text with at least one but fewer than ``length`` words yields a single shingle.
        """
        shingle_counts = np.maximum(self.counts - length + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        stops = starts + np.repeat(np.minimum(self.counts, length), shingle_counts)
        return self.phrases(starts, stops), shingle_counts

    def rough_hashes(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. Distinct words may collide."""
        windows = sliding_uint64(self.buffer)
        starts, ends = self.gaps[:-1] + 1, self.gaps[1:]
        lengths = ends - starts
        prefix = first_bytes(windows[starts], lengths)
        suffix = first_bytes(windows[np.maximum(starts, ends - 8)], lengths)
        return mix64(mix64(prefix) + suffix + lengths.astype(np.uint64))

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs, one ID per distinct word."""
        return self._spaced().dictionary_encode().indices.to_numpy().astype(np.int64)

    def texts(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        words = list_array(
            sizes_to_offsets(keep_mask)[self.bounds], self._spaced().filter(keep_mask)
        )
        return pc.ascii_ltrim(pc.binary_join(words, b"").view(pa.string()), " ")

    def _spaced(self) -> pa.Array:
        """Return the words as an Arrow binary array, each with its leading space."""
        buffers = [
            None,
            pa.py_buffer(self.gaps.astype(np.int32)),
            pa.py_buffer(self.buffer),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
