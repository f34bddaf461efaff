"""Vectorized byte-pair encoding for batches of words.

Distinct words are normalized and split into pieces using the tokenizer's own rules. All distinct pieces are then
encoded together, with each round merging the highest-priority pair in every piece. Words that cannot safely use this
fast path fall back to the tokenizers library: very long words, and words containing special tokens or characters
whose handling differs between Unicode versions.
"""

import json
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shopsignal.llm.batches import code_points, lengths_to_offsets, text_bytes
from shopsignal.llm.packed import (
    split_at_offsets,
    interleave,
    concat_groups,
    map_distinct,
)
from shopsignal.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    byte_tokens,
    load_tokenizer,
    parse_merge_pairs,
    token_bytes,
)

MAX_WORD_LENGTH = 64
_SEPARATOR = "\0"
_POSITION_BITS = 32
# Number of pieces merged per block, small enough for the arrays to stay in the CPU cache.
_BLOCK_PIECES = 2**13


class MergeTable:
    """The vocabulary and merges of a byte-level BPE model."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = parse_merge_pairs(model)
        self._inner, self._last = (
            np.array([vocab[token + end] for token in byte_tokens()])
            for end in ("", suffix)
        )
        self._pairs = pd.Index(
            [vocab[left] << _POSITION_BITS | vocab[right] for left, right in pairs],
            dtype=np.int64,
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces must be non-empty."""
        starts = range(0, len(pieces) + 1, _BLOCK_PIECES)
        return pa.concat_arrays(
            [self._merge(pieces[start : start + _BLOCK_PIECES]) for start in starts]
        )

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges. Each piece's tokens form a doubly linked list whose ends point to a shared sentinel."""
        data, offsets = text_bytes(pieces)
        starts = offsets[:-1]
        stops = offsets[1:]
        sentinel = len(data)
        tokens = np.append(self._inner[data], -1)
        tokens[stops - 1] = self._last[data[stops - 1]]
        positions = np.arange(sentinel + 1)
        prev_pos = positions - 1
        next_pos = np.minimum(positions + 1, sentinel)
        prev_pos[starts] = next_pos[stops - 1] = sentinel

        def pack_keys(pos: np.ndarray) -> np.ndarray:
            """Pack the merge rank and position of each pair at ``pos`` into a sort key. Unmergeable pairs sort last."""
            ranks = self._pairs.get_indexer(
                tokens[pos] << _POSITION_BITS | tokens[next_pos[pos]]
            )
            return (ranks << _POSITION_BITS | pos).view(np.uint64)

        keys = pack_keys(positions)
        active_ranges = np.column_stack([starts, stops])
        while len(active_ranges):
            min_keys = np.minimum.reduceat(keys, active_ranges.ravel())[::2].view(
                np.int64
            )
            active_ranges = active_ranges[min_keys >= 0]
            min_keys = min_keys[min_keys >= 0]
            left = min_keys & (1 << _POSITION_BITS) - 1
            right = next_pos[left]
            predecessor = prev_pos[left]
            tokens[left], tokens[right] = self._merged[min_keys >> _POSITION_BITS], -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            keys[right], keys[left], keys[predecessor] = (
                keys[sentinel],
                pack_keys(left),
                pack_keys(predecessor),
            )
        return split_at_offsets(
            tokens[tokens >= 0].astype(np.int32),
            lengths_to_offsets(tokens >= 0)[offsets],
        )


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        (stage.get("normalizers") or stage.get("pretokenizers") or [stage])
        if stage
        else []
    )


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    raise ValueError(f"its normalizer {step['type']} is not supported")


def _get_pretokenizer_pattern(pre_tokenizer: dict | None) -> str:
    match _get_stage_steps(pre_tokenizer):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("it does not split texts by a pattern into pieces of bytes")


def _make_separator_aware_pattern(pattern: str) -> str:
    """Adapt ``pattern`` to concatenated words: a separator is its own piece and acts as end of text for the others."""
    return (
        _SEPARATOR
        + "|"
        + pattern.replace(r"\S", r"[^\s]").replace("[^", f"[^{_SEPARATOR}")
    )


class WordEncoder:
    """Encodes each word as an independent text. Raises ``ValueError`` for unsupported tokenizer configurations."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "ignore_merges"),
            )
        ):
            raise ValueError("its model does more than apply its merges")
        self._normalisers = list(
            map(_build_normaliser, _get_stage_steps(config["normalizer"]))
        )
        self._pattern = regex.compile(
            _make_separator_aware_pattern(
                _get_pretokenizer_pattern(config["pre_tokenizer"])
            )
        )
        self._merges = MergeTable(config["model"])
        self._library = load_tokenizer(tokenizer_json)
        self._special_tokens = [token["content"] for token in config["added_tokens"]]
        self._is_settled = cache(self._is_treated_alike)

    def encode(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        is_safe = (
            pc.binary_length(words).to_numpy() <= MAX_WORD_LENGTH
        ) & ~self._needs_library(words)
        pieces = pa.array(
            self._pieces(words.filter(is_safe).to_numpy(zero_copy_only=False)),
            pa.large_string(),
        )
        is_separator = pc.equal(pieces, _SEPARATOR).to_numpy(zero_copy_only=False)
        word_offsets = np.append(0, np.cumsum(~is_separator)[is_separator])
        merged = concat_groups(
            map_distinct(self._merges.encode, pieces.filter(~is_separator)),
            word_offsets,
        )
        fallback = (
            self._library.encode(word, add_special_tokens=False)
            for word in words.filter(~is_safe).to_pylist()
        )
        return interleave(
            is_safe,
            merged,
            pa.array([np.int32(enc.ids).tobytes() for enc in fallback], merged.type),
        )

    def _pieces(self, words: Iterable[str]) -> list[str]:
        """Normalize and pre-tokenize the words, emitting a separator after each word's pieces."""
        text = _SEPARATOR.join([*words, ""])
        return self._pattern.findall(
            reduce(lambda text, normalize: normalize(text), self._normalisers, text)
        )

    def _needs_library(self, words: pa.Array) -> np.ndarray:
        unique_chars = map(
            chr,
            np.flatnonzero(
                np.bincount(code_points(text_bytes(words)[0].tobytes().decode()))
            ),
        )
        unsafe = [
            _SEPARATOR,
            *self._special_tokens,
            *(char for char in unique_chars if not self._is_settled(char)),
        ]
        pattern = "|".join(
            "".join(rf"\x{{{ord(character):x}}}" for character in substring)
            for substring in unsafe
        )
        return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)

    def _is_treated_alike(self, character: str) -> bool:
        """Return whether a character exists in Unicode 3.2 and is normalized and split exactly as in the library."""
        probe = character.join(["", "a", " ", "  ", "1", "!", " a'", "a", ""])
        normalized = (
            self._library.normalizer.normalize_str(probe)
            if self._library.normalizer
            else probe
        )
        pieces = self._library.pre_tokenizer.pre_tokenize_str(normalized)
        expected = [*(token_bytes(piece).decode() for piece, _ in pieces), _SEPARATOR]
        return (
            unicodedata.ucd_3_2_0.category(character) != "Cn"
            and self._pieces([probe] * 2) == expected * 2
        )
