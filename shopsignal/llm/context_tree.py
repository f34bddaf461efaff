"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

A gram is a byte context plus the next byte, packed into an integer after a leading sentinel bit. Shifting out
its last byte gives its context, which identifies a tree node. The model is static, so the code length of a byte
depends only on its longest gram, and each distinct gram in a batch of texts is scored once.
"""

import numpy as np
import pyarrow as pa

from shopsignal.llm.batches import text_bytes

MAX_ORDER = 6
# Pads the context before a text's first byte; it never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_ROOT = 1


def gram_suffix(grams, length: int):
    """Return the last ``length`` bytes of each gram as a packed gram."""
    return grams % (1 << 8 * length) + (1 << 8 * length)


def extract_longest_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte, with ``order`` bytes of context, and the offsets of the texts."""
    data, offsets = text_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _PADDING_BYTE)
    grams = np.ones(len(padded) - order, np.int64)
    for start in range(order + 1):
        grams <<= 8
        grams |= padded[start : start + len(grams)]
    return grams[padded[order:] != _PADDING_BYTE], offsets


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Look up ``queries`` in the sorted ``keys`` and return their values, or 0 for missing keys."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[..., indices], 0)


class ContextTree:
    """PPM model for one language. Requires counts for at least one gram, and for all suffixes of every gram."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(grams)
        self._grams = grams[sort_indices]
        self._counts = counts[sort_indices]
        self._order = order
        self._contexts, starts, distinct_counts = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        suffixes = np.zeros_like(self._grams)
        for length in range(1, order + 1):
            suffixes = np.where(
                self._grams >> 8 * (length + 1) == 1,
                gram_suffix(self._grams, length),
                suffixes,
            )
        # After an escape, the bytes seen in this context are excluded from the counts of the next shorter context.
        exclusion_counts = np.add.reduceat(
            _lookup_sorted(self._grams, self._counts, suffixes), starts
        )
        self._nodes = np.array(
            [np.add.reduceat(self._counts, starts), distinct_counts, exclusion_counts]
        )
        self._unseen_bytes = 256 - int(distinct_counts[self._contexts == _ROOT].sum())

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each longest gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(grams))
        unresolved, excluded = np.arange(len(grams)), 0
        for length in range(self._order + 1, 0, -1):
            suffixes = gram_suffix(grams[unresolved], length)
            count = _lookup_sorted(self._grams, self._counts, suffixes)
            total, escapes, exclusion_counts = _lookup_sorted(
                self._contexts, self._nodes, suffixes >> 8
            )
            # Escaping from an unseen context costs zero bits.
            escapes = np.maximum(escapes, 1)
            bits[unresolved] += np.log2(
                (total - excluded + escapes) / np.where(count > 0, count, escapes)
            )
            unresolved = unresolved[count == 0]
            excluded = exclusion_counts[count == 0]
        bits[unresolved] += np.log2(self._unseen_bytes)
        return bits
