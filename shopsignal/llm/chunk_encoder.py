"""Chunk-level tokenization that encodes each recurring chunk only once.

Texts are split with a rolling hash, so a passage produces the same chunks regardless of its position. A cut point
can fall inside a word, making the adjacent tokens incorrect. The text around every cut point is therefore re-encoded
over a growing span until the tokens match. All positions are byte offsets into a batch of texts.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignal.llm.batches import text_bytes
from shopsignal.llm.packed import (
    split_at_offsets,
    extract_ranges,
    interleave,
    concat_groups,
    map_distinct,
)
from shopsignal.llm.word_encoder import WordEncoder

# On average, one in 2**8 windows of 2**4 bytes ends at a cut point, unless the previous candidate is too close.
CHUNK_BITS = 8
_WINDOW_BITS = 4
MIN_CHUNK_BYTES = 32
_HASH_BASE = 0x9E3779B1
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the cut points between consecutive chunks of each text. They never split a UTF-8 character."""
    hashes = data * np.uint32(_HASH_BASE)
    window_size = 1 << _WINDOW_BITS
    for width in (1 << power for power in range(_WINDOW_BITS)):
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32)) + hashes[width:]
        )
    candidates = np.flatnonzero(hashes[:-1] < 1 << (32 - CHUNK_BITS)) + window_size
    text_starts = offsets[np.searchsorted(offsets, candidates, "right") - 1]
    is_valid = (candidates - text_starts >= window_size) & (
        data[candidates] & 0xC0 != 0x80
    )
    candidates = candidates[is_valid]
    text_starts = text_starts[is_valid]
    return candidates[
        np.minimum(np.diff(candidates, prepend=0), candidates - text_starts)
        >= MIN_CHUNK_BYTES
    ]


def content_defined_chunks(texts: pa.Array) -> pa.Array:
    """Split each text into a list of chunks. All but the last have at least ``MIN_CHUNK_BYTES`` bytes."""
    data, offsets = text_bytes(texts)
    bounds = _merge_sorted_offsets(offsets, _cuts(data, offsets))
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets),
        split_at_offsets(data, bounds).cast(pa.string()),
    )


def _merge_sorted_offsets(*offset_arrays: np.ndarray) -> np.ndarray:
    """Merge and deduplicate sorted offset arrays. A stable sort merges them in linear time."""
    merged = np.sort(np.concatenate(offset_arrays), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` merged with the start of each whitespace run. No token spans these boundaries."""
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) < 5)
    starts = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    follows_whitespace = np.isin(
        data[starts - 2].astype(np.uint16) << 8 | data[starts - 1],
        _MULTIBYTE_WHITESPACE,
    )
    return _merge_sorted_offsets(offsets, starts[~follows_whitespace])


class ChunkEncoder:
    """Encodes texts to token ids packed as 32-bit integers. ``shared`` is a cache of pre-encoded chunks."""

    def __init__(self, definition: str, shared: Mapping[bytes, bytes]):
        self._words = WordEncoder(definition)
        self._shared = shared

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as a standalone text, using cached tokens where available."""
        cached = pa.array(
            map(self._shared.get, chunks.cast(pa.large_binary()).to_pylist()),
            pa.large_binary(),
        )
        is_cache_miss = cached.is_null().to_numpy(zero_copy_only=False)
        return interleave(
            is_cache_miss,
            self._encode_anew(chunks.filter(is_cache_miss)),
            cached.drop_null(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode whole texts, reusing each chunk's interior tokens and repairing those at the cut points."""
        data, offsets = text_bytes(texts)
        cut_points = _cuts(data, offsets)
        chunk_bounds = _merge_sorted_offsets(offsets, cut_points)
        tokens, token_bounds = text_bytes(
            map_distinct(self.encode_chunks, split_at_offsets(data, chunk_bounds))
        )

        # A chunk's interior excludes its first and last word.
        word_bounds = _find_word_boundaries(data, chunk_bounds)
        first_word_idx = np.searchsorted(word_bounds, chunk_bounds)
        chunk_idx = np.flatnonzero(np.diff(first_word_idx) > 2)
        starts = word_bounds[first_word_idx[chunk_idx] + 1]
        stops = word_bounds[first_word_idx[chunk_idx + 1] - 1]
        segment_bounds = _merge_sorted_offsets(chunk_bounds, starts, stops)
        interior_idx = np.searchsorted(segment_bounds, starts)
        edge_tokens = self._encode_parts(
            data, segment_bounds, ~np.isin(segment_bounds[:-1], starts)
        )
        lengths = pc.binary_length(edge_tokens).to_numpy()
        head_lengths = lengths[interior_idx - 1]
        tail_lengths = lengths[interior_idx + 1]
        spans = np.column_stack(
            [
                token_bounds[chunk_idx] + head_lengths,
                token_bounds[chunk_idx + 1] - tail_lengths,
            ]
        )
        interior_tokens = split_at_offsets(tokens, np.append(spans, len(tokens))).take(
            np.arange(0, spans.size, 2)
        )

        segment_bounds, encoded = self._repair(
            data,
            segment_bounds,
            _replace_at_indices(edge_tokens, interior_idx, interior_tokens),
            cut_points,
        )
        return concat_groups(encoded, np.searchsorted(segment_bounds, offsets))

    def _repair(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        encoded: pa.Array,
        cut_points: np.ndarray,
    ) -> tuple[np.ndarray, pa.Array]:
        """Repair the tokens around ``cut_points`` and return the updated segment bounds and tokens.

        Adjacent segments are re-encoded together. If the result differs from their concatenated tokens, they are
        merged and the merged segment's cut points are rechecked. A segment between two cut points is longer than any
        tokenizer's lookahead, so once all adjacent pairs match, the full encoding is correct.
        """
        pending = cut_points
        while len(pending):
            right = np.searchsorted(bounds, pending)
            reencoded = self._encode_anew(
                extract_ranges(data, bounds[right - 1], bounds[right + 1])
            )
            concatenated = concat_groups(
                encoded.take(np.column_stack([right - 1, right]).ravel()),
                np.arange(len(right) + 1) * 2,
            )
            is_mismatch = pc.not_equal(reencoded, concatenated).to_numpy(
                zero_copy_only=False
            )
            encoded = _replace_at_indices(
                encoded, right[is_mismatch] - 1, reencoded.filter(is_mismatch)
            )
            remaining = np.delete(np.arange(len(bounds)), right[is_mismatch])
            bounds = bounds[remaining]
            encoded = encoded.take(remaining[:-1])
            merge_sizes = np.diff(remaining)
            if (merge_sizes > 2).any():
                encoded = pc.if_else(
                    merge_sizes > 2,
                    self._encode_parts(data, bounds, merge_sizes > 2),
                    encoded,
                )
            pending = np.intersect1d(
                cut_points, [bounds[:-1][merge_sizes > 1], bounds[1:][merge_sizes > 1]]
            )
        return bounds, encoded

    def _encode_parts(
        self, data: np.ndarray, bounds: np.ndarray, mask: np.ndarray
    ) -> pa.Array:
        """Encode the segments selected by ``mask``, returning empty token sequences for the rest."""
        return self._encode_anew(
            extract_ranges(data, bounds[:-1], np.where(mask, bounds[1:], bounds[:-1]))
        )

    def _encode_anew(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        word_bounds = _find_word_boundaries(data, offsets)
        return concat_groups(
            map_distinct(self._words.encode, split_at_offsets(data, word_bounds)),
            np.searchsorted(word_bounds, offsets),
        )


def _replace_at_indices(
    strings: pa.Array, indices: np.ndarray, replacements: pa.Array
) -> pa.Array:
    take_indices = np.arange(len(strings))
    take_indices[indices] = len(strings) + np.arange(len(indices))
    return pa.concat_arrays([strings, replacements]).take(take_indices)
