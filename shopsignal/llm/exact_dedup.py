"""Exact deduplication using counting quotient filters.

Each partition counts its fingerprints in one filter per fingerprint range, and the filters are then shuffled by
range and merged. A document whose fingerprint occurs once is unique. Only the remaining texts are compared, byte
by byte, so a fingerprint collision adds work but never drops a distinct document.
"""

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.batches import group_by_size
from shopsignal.llm.corpus import (
    ASCII_WHITESPACE,
    deduplicate_by_id,
    sanitize_text,
    exclude_documents,
)
from shopsignal.llm.joins import broadcast_if_small, salted_lookup
from shopsignal.llm.quotient_filter import QuotientFilter
from shopsignal.storage import Scratch, store

FILTER_ENTRIES = 2**21
_MIN_RANGE_BITS = 5
_FILTER_SCHEMA = (
    "range bigint, remainder_bits bigint, slot_bytes bigint, "
    "occupieds binary, run_ends binary, counters binary, slots binary"
)


def normalise_whitespace() -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, by far the most common run."""
    return F.regexp_replace(
        sanitize_text(),
        rf"[{ASCII_WHITESPACE}](?:[{ASCII_WHITESPACE}]++|(?<!\x20))",
        " ",
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each duplicated ``fingerprint`` (``bits`` bits wide) in a stored table, with its number of ``copies``.

    The number of ranges is chosen to limit a merged filter to about ``FILTER_ENTRIES`` entries. A fingerprint
    takes a single entry in each filter, however often it occurs.
    """
    range_bits = min(
        bits,
        max(_MIN_RANGE_BITS, (fingerprints.count() // FILTER_ENTRIES).bit_length()),
    )
    low_bits = bits - range_bits

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in group_by_size(
            (batch["fingerprint"].to_numpy() for batch in batches), FILTER_ENTRIES
        ):
            values, counts = np.unique(np.concatenate(chunks), return_counts=True)
            ranges, starts = np.unique(values >> low_bits, return_index=True)
            range_entries = zip(
                np.split(values & ((1 << low_bits) - 1), starts[1:]),
                np.split(counts, starts[1:]),
            )
            filters = (
                QuotientFilter.build(*entries, low_bits) for entries in range_entries
            )
            yield pa.RecordBatch.from_pylist(
                [{"range": n, **asdict(qf)} for n, qf in zip(ranges, filters)]
            )

    def merge_filters(filters: pa.Table) -> pa.Table:
        partial_filters = (
            QuotientFilter(**row) for row in filters.drop_columns("range").to_pylist()
        )
        values, counts = QuotientFilter.merge(partial_filters, low_bits).entries()
        range_prefix = filters["range"][0].as_py() << low_bits
        return pa.table(
            {
                "fingerprint": range_prefix | values[counts > 1],
                "copies": counts[counts > 1],
            }
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, _FILTER_SCHEMA
    )
    return filters.groupBy("range").applyInArrow(
        merge_filters, "fingerprint bigint, copies bigint"
    )


def _verify_duplicate_groups(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Compare candidate texts and return ``doc_id``, ``keep_id`` and ``group_size``.

    Texts are first grouped within each salt bucket (``lane``), then one per group is compared across buckets.
    """
    bucket_window = Window.partitionBy("fingerprint", "lane", "text")
    is_first = F.col("doc_id") == F.col("first_id")
    members = candidates.withColumns(
        {
            "first_id": F.min("doc_id").over(bucket_window),
            "members": F.count("*").over(bucket_window),
        }
    ).withColumn("text", F.when(is_first, F.col("text")))
    members = scratch.store(members)
    text_window = Window.partitionBy("fingerprint", "text")
    groups = members.filter(is_first).select(
        "first_id",
        F.min("doc_id").over(text_window).alias("keep_id"),
        F.sum("members").over(text_window).alias("group_size"),
    )
    return (
        members.select("doc_id", "first_id").join(groups, "first_id").drop("first_id")
    )


def _find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int, scratch: Scratch
) -> DataFrame:
    if not 1 <= fingerprint_bits <= 63:
        raise ValueError("a fingerprint has 1 to 63 bits")
    fingerprint = F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - fingerprint_bits)
    digests = documents.select(
        "doc_id", F.sha2(normalise_whitespace(), 256).alias("text_sha256")
    )
    digests = scratch.store(digests.withColumn("fingerprint", fingerprint))
    duplicates = scratch.store(find_duplicate_fingerprints(digests, fingerprint_bits))
    salted_keys = salted_lookup(digests, duplicates, "fingerprint", "copies").select(
        "doc_id", "fingerprint", "lane"
    )
    candidates = documents.select("doc_id", "text").join(
        broadcast_if_small(scratch.store(salted_keys)), "doc_id"
    )
    groups = _verify_duplicate_groups(
        candidates.withColumn("text", normalise_whitespace().cast("binary")), scratch
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def find_copies(documents: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group documents whose texts are identical after collapsing runs of ASCII whitespace.

    Returns each ``doc_id`` with its group's smallest id ``keep_id``, the ``group_size``, a ``kept`` flag, and the
    ``text_sha256`` of the normalised text. Null and empty texts form one group. Null ids are dropped and duplicate
    ids count once (see ``deduplicate_by_id``). The result does not depend on ``fingerprint_bits``.
    """
    with Scratch(documents.sparkSession) as scratch:
        return store(
            _find_exact_duplicates(
                deduplicate_by_id(documents), fingerprint_bits, scratch
            )
        )


def drop_copies(documents: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Drop exact duplicates, returning all columns of the documents that ``find_copies`` marks as ``kept``."""
    documents = deduplicate_by_id(documents)
    with Scratch(documents.sparkSession) as scratch:
        return exclude_documents(
            documents,
            _find_exact_duplicates(documents, fingerprint_bits, scratch).filter(
                ~F.col("kept")
            ),
        )
