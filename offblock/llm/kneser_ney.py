"""An interpolated Kneser-Ney character n-gram model, stored in sorted hash arrays.

Each n-gram packs four 16-bit symbols into a uint64, with the predicted symbol in the lowest bits.
"""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offblock.llm.tasks import sizes_to_offsets
from offblock.llm.words import mix64

ORDER = 4

_SYMBOL_BITS = np.uint64(16)
_SYMBOLS = 1 << 16
_BOUNDARY = ord(" ")
_SURROGATES = range(0xD800, 0xE000)


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol: a lowercase letter or the word boundary.

    Letters that do not fit in 16 bits are mapped into the surrogate range and may collide.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_letter = np.strings.isalpha(characters)
    is_upper = np.strings.isupper(characters)
    code_points[is_upper] = [
        ord(letter.lower()[0]) for letter in characters[is_upper].tolist()
    ]
    code_points[_SYMBOLS:] = _SURROGATES.start + code_points[_SYMBOLS:] % len(
        _SURROGATES
    )
    return np.where(is_letter, code_points, _BOUNDARY).astype(np.uint16)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams (one per letter and per word end) and the n-gram count of each text."""
    padded = [" " * (ORDER - 1) + text + " " for text in texts.to_pylist()]
    symbols = _build_symbol_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    text_starts = sizes_to_offsets([len(text) for text in padded])
    is_letter = symbols != _BOUNDARY
    is_target = is_letter.copy()
    is_target[1:] |= is_letter[:-1]
    counts = np.add.reduceat(is_target, text_starts[:-1], dtype=np.int64)
    keep_mask = is_target.copy()
    keep_mask[text_starts[:-1, None] + np.arange(ORDER - 1)] = True
    stream = symbols[keep_mask].astype(">u2")
    windows = np.ndarray(len(stream) - ORDER + 1, ">u8", stream, strides=2)
    return windows[is_target[keep_mask][ORDER - 1 :]].astype(np.uint64), counts


def _suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 16 * order) - 1)


class _HashArray(NamedTuple):
    """A lookup table sorted by key hash for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_HashArray":
        hashes = mix64(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = mix64(keys)
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class KneserNey:
    """A model of one language, built from its distinct n-grams and their counts.

    Each order discounts its counts and redistributes that probability mass according to the next
    lower order. Lower orders use continuation counts (the number of distinct preceding symbols).
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders: list[tuple[_HashArray, _HashArray]] = []
        for order in range(ORDER, 0, -1):
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_indices, successor_counts = np.unique(
                ngrams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_indices, counts)
            discounted_probs = _HashArray.of(
                ngrams, (counts - discount) / context_totals[context_indices]
            )
            backoff_weights = _HashArray.of(
                contexts, discount * successor_counts / context_totals
            )
            self._orders.insert(0, (discounted_probs, backoff_weights))
            ngrams, counts = np.unique(_suffix(ngrams, order - 1), return_counts=True)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 1 / _SYMBOLS)
        for order, (discounted_probs, backoff_weights) in enumerate(self._orders, 1):
            suffixes = pa.array(_suffix(ngrams, order)).dictionary_encode()
            unique_suffixes = suffixes.dictionary.to_numpy()
            indices = suffixes.indices.to_numpy()
            weight = backoff_weights.get(unique_suffixes >> _SYMBOL_BITS, 1.0)
            probability = (
                discounted_probs.get(unique_suffixes, 0.0)[indices]
                + weight[indices] * probability
            )
        return -np.log2(probability)
