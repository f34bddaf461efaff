import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsignal.llm.context_tree import ContextTree
from shopsignal.llm.language import identify_languages, train_language_models
from shopsignal.llm.queries import languages
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_corpus_df,
    generate_prose,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows


def contexts(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    return ((padded[n - order : n], padded[n]) for n in range(order, len(padded)))


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits using textbook byte-by-byte prediction by partial matching (PPM)."""
    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for sample in training_texts for pair in contexts(sample, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def generate_samples(
    seed: int, samples_per_language: int, num_words: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (generate_prose(rng, num_words, language), language)
        for language in [*LANGUAGES] * samples_per_language
    ]


def learn(spark, rows, **options):
    return train_language_models(
        make_df(spark, rows, "text string, lang string").repartition(3), **options
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_languages_of_held_out_documents(spark, sample_corpus):
    labels = read_column_by_id(sample_corpus, "lang")
    predictions = collect_sorted_rows(languages(spark, sample_corpus))
    assert [row[:2] for row in predictions] == [
        (doc_id, is_held_out(doc_id)) for doc_id in labels
    ]
    assert all(0 <= row[3] <= 1 for row in predictions)
    is_correct = [
        labels[doc_id] == language
        for doc_id, held_out, language, *_ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    training_rows = generate_samples(1, 3, 60)
    texts = [text for text, _ in generate_samples(2, 2, 30)] + [
        text for text in EDGE_CASE_TEXTS if any(map(str.isalpha, text or ""))
    ]
    predictions = collect_sorted_rows(
        identify_languages(
            make_corpus_df(spark, texts), learn(spark, training_rows, order=order)
        )
    )
    for text, (_, language, _, bits) in zip(texts, predictions, strict=True):
        expected_lengths = {
            name: reference_code_length(
                [sample for sample, lang in training_rows if lang == name], text, order
            )
            for name in LANGUAGES
        }
        assert (
            bits
            == pytest.approx(expected_lengths[language])
            == pytest.approx(min(expected_lengths.values()))
        )


def test_pruned_models_are_bounded_normalized_and_accurate(spark):
    models = learn(spark, generate_samples(1, 10, 200), max_grams=600)
    test_rows = generate_samples(2, 10, 30)
    assert 300 < sum(len(ngrams) for ngrams, _ in models.counts.values()) <= 600
    next_byte_ngrams = int.from_bytes(b"\x01 th\x00") + np.arange(256)
    assert np.exp2(
        -ContextTree(*models.counts["en"], 3).code_lengths(next_byte_ngrams)
    ).sum() == pytest.approx(1)
    predictions = collect_sorted_rows(
        identify_languages(
            make_corpus_df(spark, [text for text, _ in test_rows]), models
        )
    )
    assert [row[1] for row in predictions] == [language for _, language in test_rows]


def test_ties_break_alphabetically_and_text_without_letters_is_undetermined(spark):
    models = learn(
        spark, [("same", "b"), ("same", "a"), ("other", None), (None, "c"), ("", "d")]
    )
    predictions_df = identify_languages(
        make_corpus_df(spark, ["other", None, "", "12 + 3 😀"]), models
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (1, "a", 0.5),
        *((n, "und", 0.0) for n in (2, 3, 4)),
    ]


def test_training_excludes_held_out_documents(spark, tmp_path):
    documents = [
        (n, "words", "held out" if is_held_out(n) else None, "web", 5)
        for n in range(20)
    ]
    assert set(
        collect_sorted_rows(
            languages(spark, write_corpus(tmp_path, documents=documents)), "lang_pred"
        )
    ) == {("und",)}
