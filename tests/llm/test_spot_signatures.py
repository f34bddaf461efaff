import random

import pytest
import regex

from shopsignal.llm import joins
from shopsignal.llm.spot_signatures import (
    SpotSigs,
    compare_versions,
    fingerprint_documents,
    search_fingerprints,
)
from tests.llm.support import LANGUAGES, EDGE_CASE_TEXTS, make_corpus_df, generate_prose
from tests.support import make_df, numbered, collect_sorted_rows


def reference_signatures(text: str | None, method: SpotSigs = SpotSigs()) -> set[tuple]:
    def build_signature(anchor: str, following_words: list[str]) -> tuple:
        return (
            anchor,
            *following_words[method.distance - 1 :: method.distance][: method.chain],
        )

    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stop_words = {*method.anchors, *method.fillers}
    signatures = {
        build_signature(
            word,
            [next_word for next_word in words[n + 1 :] if next_word not in stop_words],
        )
        for n, word in enumerate(words)
        if word in method.anchors
    }
    if len(signatures) < method.min_signatures:
        signatures |= {
            build_signature(word, words[n + 1 :]) for n, word in enumerate(words)
        }
    return signatures


def jaccard(left: set, right: set) -> float:
    return round(len(left & right) / len(left | right), 9) if left | right else 1.0


def compare(spark, pairs, **options) -> list[tuple]:
    pairs_df = make_df(
        spark, numbered(pairs), "doc_id bigint, text string, other string"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(compare_versions(pairs_df, ["other"], **options))
    ]


@pytest.mark.parametrize(
    "method", [SpotSigs(), SpotSigs(chain=3, distance=2, min_signatures=0)]
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, method):
    rng = random.Random(0)
    texts = [
        generate_prose(rng, rng.randint(1, 200), language)
        for language in [*LANGUAGES] * 15
    ]
    pairs = [
        (text, text[: len(text) // 2] + generate_prose(rng, 20)) for text in texts
    ] + list(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]))
    for pair, (left_fingerprint, right_fingerprint, similarity) in zip(
        pairs, compare(spark, pairs, threshold=0.001, method=method), strict=True
    ):
        left, right = (reference_signatures(text, method) for text in pair)
        assert (
            len(left_fingerprint.split()),
            len(right_fingerprint.split()),
            similarity,
        ) == (len(left), len(right), jaccard(left, right))


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    article = generate_prose(random.Random(0), 200) + " last words"
    texts = [
        article,
        f"Home | News | Login\n{article}\nImprint | Contact",
        article.upper().replace(",", " -"),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    fingerprint_documents(make_corpus_df(spark, texts)), "fingerprint"
                )
            )
        )
        == 1
    )


def test_length_filter_skips_sets_with_dissimilar_sizes(spark):
    def make_text(num_signatures: int) -> str:
        return " ".join(f"the first{n} second{n}" for n in range(num_signatures))

    results = compare(
        spark,
        [
            (make_text(100), make_text(num_signatures))
            for num_signatures in (100, 80, 79, 10, 0)
        ],
        threshold=0.8,
    )
    assert [similarity for *_, similarity in results] == [1, 0.8, 0, 0, 0]


@pytest.mark.parametrize(
    "threshold, lane_rows", [(0.5, 256), (0.8, 256), (1.0, 256), (0.5, 2)]
)
def test_search_matches_brute_force(spark, monkeypatch, threshold, lane_rows):
    monkeypatch.setattr(joins, "LEAST_LANE_ROWS", lane_rows)
    rng = random.Random(1)
    originals = [generate_prose(rng, rng.randint(5, 150)) for _ in range(12)]
    texts = [
        text[: round(len(text) * rng.choice((0.5, 0.7, 0.8, 0.9, 1)))]
        for text in originals * 12
    ] + EDGE_CASE_TEXTS
    sets = [reference_signatures(text) for text in texts]
    expected = [
        (query_id, doc_id, sets.count(doc_set), jaccard(query_set, doc_set))
        for query_id, query_set in enumerate(sets, start=1)
        for doc_id, doc_set in enumerate(sets, start=1)
        if query_id % 5 == 0
        and query_set
        and sets.index(doc_set) == doc_id - 1
        and jaccard(query_set, doc_set) >= threshold
    ]
    documents_df = make_corpus_df(spark, texts)
    assert (
        collect_sorted_rows(
            search_fingerprints(
                documents_df.filter("doc_id % 5 = 0"), documents_df, threshold
            )
        )
        == expected
    )
