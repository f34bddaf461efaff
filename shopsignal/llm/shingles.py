"""Hash the words and word shingles of a batch of texts to 64-bit integers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shopsignal.llm.batches import lengths_to_offsets

# 2**64 divided by the golden ratio, a multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        return cls(
            hashes[encoded.indices.to_numpy()[is_word]],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles.

        A text with fewer than ``width`` words yields one shingle, or none if it is empty.
        """
        padded = np.insert(self.hashes, np.repeat(self.offsets[1:], width - 1), 0)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles ^= padded[offset : offset + len(shingles)]
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        word_counts = np.diff(self.offsets)
        starts = self.offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
        stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        return [
            _sorted_unique(shingles[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the threshold is 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return Words.of(texts).shingle_sets(self.width)

    def suffices(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)
