"""Test how each operator handles empty tables, nulls, duplicate rows and extra columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.bpe import encode_documents
from shopsignal.llm.corpus import SCHEMAS
from shopsignal.llm.exact_dedup import drop_copies, find_copies
from shopsignal.llm.jaccard_join import drop_near_copies, find_near_copies
from shopsignal.llm.language import identify_languages, train_language_models
from shopsignal.llm.mixing import MixConfig, cycling_weights, plan_mix
from shopsignal.llm.personal_data import find_personal_data, redact_personal_data
from shopsignal.llm.quality import drop_low_quality, score_quality
from shopsignal.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from shopsignal.llm.secret_scan import find_secrets, redact_secrets
from shopsignal.llm.spot_signatures import (
    compare_versions,
    fingerprint_documents,
    search_fingerprints,
)
from shopsignal.llm.token_counts import count_tokens
from shopsignal.llm.vocabulary import resolve_tokenizer_path
from shopsignal.storage import store
from tests.llm.support import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import make_df, side_by_side

ALL_ROW_IDS = [row[0] for row in EDGE_CASE_ROWS]
DISTINCT_IDS = [1, 2, 3, 4, 5, 6]
TWO_EPOCH_RECIPE = MixConfig(cycling_weights([1]), budget=2, max_epochs=2)

# Each operator and its expected output IDs for the edge-case rows. Filters also preserve the input schema.
REPORTS = {
    "copies": (find_copies, DISTINCT_IDS),
    "near_copies": (find_near_copies, DISTINCT_IDS),
    "quality": (lambda df: score_quality(df, df), ALL_ROW_IDS),
    "languages": (
        lambda df: identify_languages(df, train_language_models(df)),
        ALL_ROW_IDS,
    ),
    "mix_sizes": (lambda df: plan_mix(df, TWO_EPOCH_RECIPE).sizes, DISTINCT_IDS),
    "fingerprints": (fingerprint_documents, ALL_ROW_IDS),
    "versions": (lambda df: compare_versions(df, ["source"]), ALL_ROW_IDS),
    "fingerprint_search": (lambda df: search_fingerprints(df, df), [1, 1, 3, 6]),
    "token_counts": (
        lambda df: count_tokens(df, resolve_tokenizer_path(COUNTING_TOKENIZER)),
        ALL_ROW_IDS,
    ),
    "personal_data": (find_personal_data, ALL_ROW_IDS),
    "tokens": (
        lambda df: encode_documents(df, resolve_tokenizer_path(TRAINING_TOKENIZER)),
        ALL_ROW_IDS,
    ),
    "secrets": (find_secrets, DISTINCT_IDS),
}
FILTERS = {
    "drop_copies": (drop_copies, [1, 3, 4, 6]),
    "drop_near_copies": (drop_near_copies, [1, 3, 4, 5, 6]),
    "drop_low_quality": (lambda df: drop_low_quality(df, df), [1, 2, 3, 6]),
    "mix": (lambda df: plan_mix(df, TWO_EPOCH_RECIPE).rows(), [1, 2, 3, 6] * 2),
    "redact_personal_data": (redact_personal_data, ALL_ROW_IDS),
    "redact_secrets": (lambda df: redact_secrets(df, find_secrets(df)), DISTINCT_IDS),
}
OPERATORS = REPORTS | FILTERS


def awkward_rows_give_the_stated_ids(spark, name: str) -> None:
    operator, expected_ids = OPERATORS[name]
    documents_df = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    )
    # Append an invalid UTF-8 byte to one text.
    malformed_text = F.concat("text", F.unhex(F.lit("FF")).cast("string"))
    documents_df = store(
        documents_df.withColumn(
            "text",
            F.when(F.col("doc_id") == 6, malformed_text).otherwise(F.col("text")),
        )
    )
    result_df = operator(documents_df)
    rows = result_df.collect()
    assert Counter(row["doc_id"] for row in rows) == Counter(expected_ids)
    if name in FILTERS:
        assert result_df.dtypes == documents_df.dtypes
        assert {tuple(row).count("clash") for row in rows} == {
            len(documents_df.columns) - 5
        }
    else:
        assert "clash" not in repr(rows)


def an_empty_table_gives_no_rows(spark, name: str) -> None:
    operator, _ = OPERATORS[name]
    assert operator(make_df(spark, [], SCHEMAS["documents"])).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    with side_by_side(
        request, spark, lambda session, check, name: check(session, name)
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "check", [awkward_rows_give_the_stated_ids, an_empty_table_gives_no_rows]
)
@pytest.mark.parametrize("name", OPERATORS)
def test_operator(request, checks, name, check):
    checks[request.node.nodeid].result()
