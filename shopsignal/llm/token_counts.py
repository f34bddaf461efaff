"""Count tokens without materializing them, by compiling a byte-level BPE tokenizer into two transducers.

The first splits texts into pieces using a prefix scan over chunk state maps (``piece_transducer``). The second reads
a piece and sums the counts on its transitions (``merge_transducer``). It begins and ends every piece in its start
state, so a piece's state map reduces to a count, identical pieces share that count, and composition is a prefix sum.
"""

import json
import re
import sys
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from shopsignal.llm.batches import (
    code_points,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
)
from shopsignal.llm.merge_transducer import MergeTransducer
from shopsignal.llm.piece_transducer import NAMED_CHARACTERS, CharClass, PieceTransducer
from shopsignal.llm.vocabulary import token_bytes

_UNKNOWN_CHAR_CLASS = 255


def _classify_character(character: str) -> CharClass:
    """Classify a character by probing the library's pre-tokenizer, since classes vary between Unicode versions."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    probes = {"a": CharClass.LETTER, "1": CharClass.DIGIT, "!": CharClass.SYMBOL}
    matches = (
        kind
        for prefix, kind in probes.items()
        if len(pre_tokenizer.pre_tokenize_str(prefix + character)) == 1
    )
    return NAMED_CHARACTERS.get(character, next(matches, CharClass.BLANK))


class TokenCounter:
    """A byte-level BPE tokenizer compiled for counting tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._pieces = PieceTransducer()
        self._merges = MergeTransducer(merges)
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN_CHAR_CLASS, np.uint8)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        # Process the batch as one string. A STOP (a one-token piece) replaces each special token and ends each text.
        segments_by_text = [self._special.split(text) for text in texts]
        segments = [
            segment for text_segments in segments_by_text for segment in text_segments
        ]
        joined = "\0".join([*segments, ""])
        segment_offsets = lengths_to_offsets([len(segment) + 1 for segment in segments])
        char_classes = self._classify(code_points(joined))
        char_classes[segment_offsets[1:] - 1] = CharClass.STOP
        starts = self._pieces.piece_starts(char_classes)

        pieces = _slice_text(joined, starts).dictionary_encode()
        counts = self._merges.count(pieces.dictionary)
        token_offsets = lengths_to_offsets(counts[pieces.indices.to_numpy()])
        text_offsets = segment_offsets[
            lengths_to_offsets(list(map(len, segments_by_text)))
        ]
        return np.diff(token_offsets[np.searchsorted(starts, text_offsets)]) - 1

    def _classify(self, characters: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            characters[self._kinds[characters] == _UNKNOWN_CHAR_CLASS]
        ):
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[characters]


def _slice_text(text: str, starts: np.ndarray) -> pa.Array:
    """Split ``text`` at the character offsets in ``starts`` and return the slices as UTF-8 bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def read_tokenizer_rules(
    tokenizer: str | PathLike,
) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Read the merges and special tokens from a tokenizer's JSON file.

    Raises ``ValueError`` for unsupported configurations, which would produce incorrect counts.
    """
    config = json.loads(Path(tokenizer).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [(token_bytes(left), token_bytes(right)) for left, right in pairs], [
        token["content"] for token in added
    ]


def count_tokens(documents: DataFrame, tokenizer: str | PathLike) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, matching the tokenizers library exactly.

    No special tokens are added, and one that appears in the text counts as a single token. Null and empty texts have
    zero tokens. Null and duplicate ids are passed through. Requires no shuffle, and executors do not need access to
    the tokenizer file.
    """
    get_counter = cache_per_worker(
        documents.sparkSession, TokenCounter, *read_tokenizer_rules(tokenizer)
    )

    def count_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": get_counter().count(texts.to_pylist()),
        }

    return map_texts(documents, count_batch, "n_bytes bigint, n_tokens bigint")
