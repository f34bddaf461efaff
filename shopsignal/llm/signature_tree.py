"""Set-similarity self-join within one tile, using a signature tree.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of their set sizes. Together these
bound the overlap between any two sets drawn from a pair of nodes. The tree is self-joined top-down, and node pairs
that cannot reach the threshold are pruned along with their subtrees.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shopsignal.llm.shingles import SimilarityConfig

FANOUT = 4
MOST_BITS = 2**16
_BITS_PER_TOKEN = 16
_WORDS_PER_STEP = 2**18


@dataclass(frozen=True)
class Level:
    """The nodes at one level of the tree. The children of node n start at index ``FANOUT * n``.

    For each subtree, ``smallest`` is the minimum set size and ``largest`` is the maximum number of tokens a set can
    share. ``hidden`` is the maximum number of bit collisions within a set: tokens mapped to a bit that another token
    of the same set already occupies.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
    ) -> np.ndarray:
        common_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        size_bound = np.minimum(self.largest[left], self.largest[right])
        return similarity.suffices(
            np.minimum(bitmap_bound, size_bound),
            self.smallest[left],
            self.smallest[right],
        )


def _build_leaves(sets: Sequence[np.ndarray], max_overlaps: np.ndarray) -> Level:
    """Build the leaf level from tokens that occur in multiple sets. Tokens collide only if the bits run out."""
    sizes = np.array([len(tokens) for tokens in sets])
    _, token_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_ranks = np.cumsum(frequencies > 1)
    is_shared = frequencies[token_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    shared_counts = np.bincount(set_ids, minlength=len(sets))
    num_bits = 64 * (
        min(shared_ranks[-1], _BITS_PER_TOKEN * shared_counts.max(), MOST_BITS - 1)
        // 64
        + 1
    )
    bit_matrix = np.zeros((len(sets), num_bits), bool)
    bit_matrix[set_ids, shared_ranks[token_ids[is_shared]] % num_bits] = True
    bitmaps = np.packbits(bit_matrix, axis=1).view(np.uint64)
    collisions = shared_counts - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    return Level(bitmaps, sizes, np.minimum(shared_counts, max_overlaps), collisions)


def _child_pairs(
    left: np.ndarray, right: np.ndarray, num_children: int
) -> tuple[np.ndarray, np.ndarray]:
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    left = (left[:, None] * FANOUT + left_offsets).ravel()
    right = (right[:, None] * FANOUT + right_offsets).ravel()
    is_valid = (left <= right) & (right < num_children)
    return left[is_valid], right[is_valid]


def merge_labels(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    max_overlaps: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return the smallest label in each set's connected component. Each set must be non-empty and sorted.

    Sets with the same label are already connected, and ``max_overlaps`` bounds each set's overlap. Node pairs whose
    sets all belong to one component are skipped, so a cluster of near-duplicates costs about one exact comparison
    per member.
    """
    # Similar sets usually share their minimum hash, so sorting by it groups them and keeps the bitmaps sparse.
    order = sorted(
        range(len(sets)), key=lambda n: (sets[n][0], len(sets[n]), labels[n])
    )
    sets, labels = [sets[n] for n in order], labels[order]
    levels = [_build_leaves(sets, max_overlaps[order])]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    step = max(FANOUT**2, min(len(sets), _WORDS_PER_STEP // levels[0].bitmaps.shape[1]))

    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        starts = np.arange(0, len(sets), FANOUT**height)
        min_label = np.minimum.reduceat(labels, starts)
        max_label = np.maximum.reduceat(labels, starts)
        is_candidate = np.minimum(min_label[left], min_label[right]) != np.maximum(
            max_label[left], max_label[right]
        )
        is_candidate[is_candidate] = levels[height].may_link(
            left[is_candidate], right[is_candidate], similarity
        )
        left, right = left[is_candidate], right[is_candidate]
        if height > 0:
            left, right = _child_pairs(left, right, len(levels[height - 1].bitmaps))
            stack += [
                (height - 1, left[n : n + step], right[n : n + step])
                for n in range(0, len(left), step)
            ]
            continue
        for i, j in zip(left.tolist(), right.tolist()):
            if labels[i] != labels[j] and _links(sets[i], sets[j], similarity):
                new_label, old_label = sorted((labels[i], labels[j]))
                labels[labels == old_label] = new_label
    return labels[np.argsort(order)]


def _links(left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig) -> bool:
    return similarity.suffices(
        len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
    )
