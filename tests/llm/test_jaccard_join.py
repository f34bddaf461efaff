import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopsignal.llm import jaccard_join, signature_tree
from shopsignal.llm.jaccard_join import find_near_copies
from shopsignal.llm.queries import near_copies
from shopsignal.llm.shingles import SimilarityConfig
from shopsignal.llm.signature_tree import merge_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    run_reference_sql,
    split_words,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def cluster_by_brute_force(sets: list[set], threshold_percent: int) -> list[int]:
    def is_similar(left: set, right: set) -> bool:
        return bool(left) and 100 * len(left & right) >= threshold_percent * len(
            left | right
        )

    return find_connected_components(
        len(sets),
        (
            (a, b)
            for a, b in combinations(range(len(sets)), 2)
            if is_similar(sets[a], sets[b])
        ),
    )


def assert_matches_brute_force(
    spark, texts, similarity: SimilarityConfig = SimilarityConfig()
) -> list[int]:
    sets = [shingles(text, similarity.width) for text in texts]
    labels = cluster_by_brute_force(sets, similarity.percent)
    expected = [(n + 1, len(sets[n]), labels[n] + 1) for n in range(len(texts))]
    assert (
        collect_sorted_rows(find_near_copies(make_corpus_df(spark, texts), similarity))
        == expected
    )
    return labels


def generate_near_duplicates(
    rng: random.Random, num_texts: int, max_initial_words: int, vocab_size: int
) -> list[str]:
    """Generate new texts and small edits of earlier ones, so many pairs fall near any similarity threshold."""
    texts = []
    for _ in range(num_texts):
        new_words = [
            f"w{rng.randrange(vocab_size)}"
            for _ in range(rng.randint(1, max_initial_words))
        ]
        words = rng.choice(texts).copy() if texts and rng.random() < 0.9 else new_words
        for word in new_words[: rng.randint(0, 2)]:
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = [word]
        texts.append(words)
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashing_preserves_shingle_overlap(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_near_duplicates(
        random.Random(width), 40, 12, 3
    )
    hashed_sets = [
        set(hashes.tolist())
        for hashes in SimilarityConfig(width).sets(pa.array(["cut off", *texts])[1:])
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize("most_bits", [64, signature_tree.MOST_BITS])
@pytest.mark.parametrize(
    "count, percent", [(1, 80), (5, 100), (64, 80), (150, 80), (150, 30)]
)
def test_signature_tree_clusters_match_brute_force(
    monkeypatch, most_bits, count, percent
):
    monkeypatch.setattr(signature_tree, "MOST_BITS", most_bits)
    similarity = SimilarityConfig(5, percent)
    sets = similarity.sets(
        pa.array(generate_near_duplicates(random.Random(count), count, 120, 1000))
    )
    labels = merge_labels(
        sets, np.arange(count), np.array(list(map(len, sets))), similarity
    )
    assert labels.tolist() == cluster_by_brute_force(
        [set(hashes.tolist()) for hashes in sets], percent
    )


def test_signature_tree_prunes_sets_sharing_only_boilerplate(monkeypatch):
    monkeypatch.setattr(
        signature_tree, "_links", lambda *sets: pytest.fail("two sets were compared")
    )
    sets = [
        np.append(np.arange(60), 100 * n + np.arange(40)).astype(np.uint64)
        for n in range(1, 300)
    ]
    assert len(
        set(
            merge_labels(
                sets, np.arange(len(sets)), np.full(len(sets), 100), SimilarityConfig()
            )
        )
    ) == len(sets)


def test_near_duplicate_groups_match_reference_sql(spark, any_corpus):
    assert collect_sorted_rows(near_copies(spark, any_corpus)) == run_reference_sql(
        any_corpus, "near_copies"
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(prefix: str, start: int, shingle_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, start + shingle_count + 4))

    pairs = [
        make_text("a", 0, 100),
        make_text("A", 0, 80),
        make_text("b", 0, 100),
        make_text("b", 0, 79),
        make_text("c", 0, 5),
        make_text("c", 1, 4),
    ]
    chain = [
        make_text("d", 10 * step, 90) for step in random.Random(0).sample(range(40), 40)
    ]
    assert (
        assert_matches_brute_force(spark, pairs + chain)
        == [0, 0, 2, 3, 4, 4] + [6] * 40
    )


@pytest.mark.parametrize(
    "similarity, vocabulary",
    [(SimilarityConfig(), 1000), (SimilarityConfig(1, 60), 90)],
)
def test_slicing_blocks_preserves_clusters(spark, monkeypatch, similarity, vocabulary):
    monkeypatch.setattr(jaccard_join, "SLICE_DOCUMENTS", 6)
    assert_matches_brute_force(
        spark,
        generate_near_duplicates(random.Random(vocabulary), 300, 90, vocabulary),
        similarity,
    )


def test_clusters_large_duplicate_groups_but_not_shared_boilerplate(spark):
    boilerplate, page = (
        " ".join(f"{prefix}{n}" for n in range(60)) for prefix in ("passage", "page")
    )
    boilerplate_texts = [
        f"{boilerplate} " + " ".join(f"own{n}_{word}" for word in range(9))
        for n in range(300)
    ]
    labels = assert_matches_brute_force(
        spark,
        [page] * 300 + [f"{page} visitor {n}" for n in range(400)] + boilerplate_texts,
    )
    assert len(set(labels)) == 301


@pytest.mark.parametrize("width, percent", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_config(width, percent):
    with pytest.raises(ValueError):
        SimilarityConfig(width, percent)
