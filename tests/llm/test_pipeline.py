"""Test the pipeline stages from raw documents to tokens. Low-quality texts are deliberately corrupted prose."""

import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from shopsignal.llm.__main__ import main
from shopsignal.llm.corpus import SCHEMAS
from shopsignal.llm.queries import TRAINING_TOKENIZER
from shopsignal.llm.vocabulary import resolve_tokenizer_path
from shopsignal.storage import store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
    write_texts,
)
from tests.support import make_df, collect_sorted_rows


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        100 + n: generate_prose(rng, 60_000 if n == 1 else 200) for n in range(400)
    }
    low_quality = {
        1000 + n: generate_prose(rng, 200).upper().replace(" ", " ~~ ")
        for n in range(80)
    }
    duplicates = {2000 + n: clean[100 + n].replace(". ", ".\t") for n in range(20)}
    near_duplicates = {3000 + n: f"{clean[100 + n]} And more." for n in range(20)}
    texts = clean | low_quality | duplicates | near_duplicates
    rows = [
        (doc_id, text, "en", "a" if doc_id % 10 == 0 else "b", None)
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, labels=[(doc_id, 1, 0) for doc_id in range(100, 300)]
    )

    input_df = stage_df = with_conflicting_columns(
        make_df(spark, rows + rows[:3] + EDGE_CASE_ROWS[5:7], SCHEMAS["documents"])
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == input_df.dtypes
        stage_df = store(stage(spark, stage_df, corpus_dir))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")
        )

    assert id_counts["quality"] == Counter([*clean, *duplicates, *near_duplicates])
    assert id_counts["exact_dedup"] == Counter([*clean, *near_duplicates])
    assert id_counts["near_dedup"] == Counter([*clean])
    assert {id_counts["mix"][doc_id] for doc_id in clean if doc_id % 10 == 0} == {3}
    assert {id_counts["mix"][doc_id] for doc_id in clean if doc_id % 10} == {0, 1}
    assert id_counts["encode"] == id_counts["mix"]
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(TRAINING_TOKENIZER))
    )
    assert all(
        token_ids == reference_tokenizer.encode(clean[doc_id]).ids
        for doc_id, token_ids in collect_sorted_rows(stage_df, "doc_id", "ids")
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path)), "doc_id", "ids"
        )
        == []
    )


def test_cli_writes_report(spark, tmp_path):
    main(
        [
            "token-counts",
            "--data",
            write_texts(tmp_path, ["Hello world"]),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, 11, 2, False)
    ]
