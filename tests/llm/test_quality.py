"""The low-quality texts in these tests are deliberately corrupted prose."""

import random
import zlib

import pytest

from shopsignal.llm.batches import map_texts
from shopsignal.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_features,
)
from shopsignal.llm.queries import quality_scores
from tests.llm.support import (
    LANGUAGES,
    read_column_by_id,
    make_corpus_df,
    generate_prose,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ~~ "),
    lambda text: text[:40] * 20,
    lambda text: " ".join(f"{word} {len(word) * 1234}" for word in text.split()),
)


def generate_mixed_quality_texts(num_clean: int, num_corrupted: int) -> list[str]:
    """Generate ``num_clean`` clean texts followed by ``num_corrupted`` corrupted texts."""
    rng = random.Random(num_clean)
    texts = [
        generate_prose(rng, rng.randint(40, 300), rng.choice([*LANGUAGES]))
        for _ in range(num_clean + num_corrupted)
    ]
    return texts[:num_clean] + [
        rng.choice(CORRUPTIONS)(text) for text in texts[num_clean:]
    ]


def ids(spark, doc_ids):
    return make_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels(spark, sample_corpus):
    labels = read_column_by_id(sample_corpus, "quality", "labels")
    scored_rows = collect_sorted_rows(quality_scores(spark, sample_corpus))
    assert [row[:2] for row in scored_rows] == [
        (n, is_held_out(n)) for n in read_column_by_id(sample_corpus, "text")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored_rows
    )
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct) > 0


def test_drops_low_quality_texts_without_negative_labels(spark):
    retained_ids = {
        doc_id
        for doc_id, _ in collect_sorted_rows(
            drop_low_quality(
                make_corpus_df(spark, generate_mixed_quality_texts(700, 300)),
                ids(spark, range(1, 200)),
            )
        )
    }
    assert len(retained_ids & set(range(1, 701))) >= 695
    assert len(retained_ids - set(range(1, 701))) <= 15


@pytest.mark.parametrize("good", [1600, 3600])
def test_class_prior_slightly_underestimates_clean_fraction(spark, good):
    features_df = map_texts(
        make_corpus_df(spark, generate_mixed_quality_texts(good, 4000 - good)),
        text_features,
        "features array<float>",
    )
    model = fit_quality_model(features_df, ids(spark, range(1, 1201)), sample_rows=4000)
    assert 0 < good / 4000 - model.prior < 0.07


def test_retains_clean_corpus(spark):
    assert (
        drop_low_quality(
            make_corpus_df(spark, generate_mixed_quality_texts(600, 0)),
            ids(spark, range(1, 200)),
        ).count()
        >= 597
    )


def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path):
    def compute_scores(tag: str, held_out_label: int) -> list[tuple]:
        documents = [
            (n, text, f"{tag}{n % 3}", f"{tag}{n % 7}", n)
            for n, text in enumerate(generate_mixed_quality_texts(150, 50))
        ]
        labels = [
            (n, held_out_label if is_held_out(n) else int(n < 150), 0)
            for n in range(0, 200, 2)
        ]
        return collect_sorted_rows(
            quality_scores(
                spark, write_corpus(tmp_path / tag, documents=documents, labels=labels)
            )
        )

    assert compute_scores("one", 0) == compute_scores("other", 1)


def test_rejects_only_blank_texts_without_usable_training_data(spark):
    scores_df = score_quality(
        make_corpus_df(spark, [None, " \n", "some words"]), ids(spark, [1, 2, None, 99])
    )
    assert collect_sorted_rows(scores_df) == [(1, 0.0), (2, 0.0), (3, 0.5)]
