from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.llm import exact_dedup, joins
from shopsignal.llm.corpus import read_corpus_table
from shopsignal.llm.exact_dedup import drop_copies, find_copies
from shopsignal.llm.queries import exact_copies
from shopsignal.llm.quotient_filter import QuotientFilter
from tests.llm.support import make_corpus_df, run_reference_sql
from tests.support import collect_sorted_rows


@st.composite
def partitions_of_fingerprints(draw):
    bits = draw(st.sampled_from([1, 4, 9, 43, 63]))
    counts = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.sampled_from([1, 1, 2, 255, 256, 2**40]),
        min_size=1,
    )
    return bits, draw(st.lists(counts, min_size=1, max_size=4))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(partitions_of_fingerprints())
def test_quotient_filter_merge_preserves_fingerprints_and_counts(example):
    bits, partitions = example
    filters = [
        QuotientFilter.build(*np.array(sorted(counts.items())).T, bits)
        for counts in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(filters, bits).entries()
    assert list(zip(fingerprints, counts)) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    assert collect_sorted_rows(exact_copies(spark, any_corpus)) == run_reference_sql(
        any_corpus, "exact_copies"
    )


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark, odd_corpus):
    groups_df = find_copies(read_corpus_table(spark, odd_corpus), fingerprint_bits=2)
    assert collect_sorted_rows(groups_df) == run_reference_sql(
        odd_corpus, "exact_copies"
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a\t\n b", "a b ", "A b", "a b", None, "", "\n", " "]
    assert collect_sorted_rows(drop_copies(make_corpus_df(spark, texts)), "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (8,),
    ]


def test_skewed_group_stays_intact_across_salt_buckets_and_filters(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_ENTRIES", 64)
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 0)
    texts = ["the same" if i % 3 == 1 else f"text {i}" for i in range(6000)]
    groups = Counter(
        collect_sorted_rows(
            find_copies(make_corpus_df(spark, texts)), "keep_id", "group_size"
        )
    )
    assert groups.pop((2, 2000)) == 2000
    assert len(groups) == 4000 and {size for _, size in groups} == {1}


def test_hot_key_is_salted_into_buckets_of_bounded_size(spark):
    skewed_df = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.greatest(F.col("id"), F.lit(3000)).alias("key")
    )
    bucket_counts_df = (
        joins.salted_lookup(skewed_df, skewed_df.groupBy("key").count(), "key", "count")
        .groupBy("key", "lane")
        .count()
    )
    total_rows, max_bucket_rows = bucket_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 9000 and max_bucket_rows < 1.5 * joins.LEAST_LANE_ROWS


@pytest.mark.parametrize("bits", [0, 64])
def test_rejects_invalid_fingerprint_width(spark, bits):
    with pytest.raises(ValueError, match="bits"):
        find_copies(make_corpus_df(spark, ["a"]), bits)
