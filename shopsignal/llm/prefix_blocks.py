"""Prefix-filter blocking for a similarity join, with no false negatives.

Shingles are ordered globally, rarest first. Two matching sets must share several of their first shingles (their
prefixes). Each prefix shingle is assigned a leader from the documents that contain it, and documents with the same
leader form a block. Each document therefore belongs to a few blocks rather than one per shingle, and every matching
pair shares at least one block.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from shopsignal.llm.batches import (
    group_by_size,
    select_id_and_text,
    lengths_to_offsets,
    cache_per_worker,
    split_batches,
)
from shopsignal.llm.joins import salted_lookup
from shopsignal.llm.shingles import SimilarityConfig
from shopsignal.session import shuffle_partitions
from shopsignal.storage import Scratch

BUCKET_POSTINGS = 2**19
MAX_CELL_BITS = 22
_STRIPE_BITS = 12
_HASH_BITS = 56
# Prefixes get one extra shingle per this many in the set; each extra shingle raises the required overlap by one.
_PREFIX_EXTENSION = 16
_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "bytes": pa.int64(),
        "set_digest": pa.binary(),
    }
    | {"stripe": pa.int64(), "counts": pa.binary()}
)


def compute_shingle_stats(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute per-document statistics and per-partition shingle counts in one pass, as two kinds of rows.

    Document rows hold the shingle set's ``size`` and ``set_digest`` and the text length in ``bytes``. Count rows
    hold shingle frequencies, hashed into a fixed number of cells and split into stripes.
    """
    cell_bits = min(
        MAX_CELL_BITS, max(_STRIPE_BITS, documents.count().bit_length() + 2)
    )

    def make_batch(**columns) -> pa.RecordBatch:
        nulls = [None] * len(next(iter(columns.values())))
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in _SHINGLE_STATS_SCHEMA.names},
            schema=_SHINGLE_STATS_SCHEMA,
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(1 << cell_bits, np.uint32)
        for batch in split_batches(batches):
            shingle_sets = similarity.sets(batch["text"])
            np.add.at(
                cell_counts,
                _cell_index(np.concatenate(shingle_sets), len(cell_counts)),
                np.uint32(1),
            )
            yield make_batch(
                doc_id=batch["doc_id"],
                size=list(map(len, shingle_sets)),
                bytes=pc.binary_length(batch["text"]).cast(pa.int64()),
                set_digest=list(map(xxh3_128_digest, shingle_sets)),
            )
        stripes = cell_counts.reshape(-1, 1 << _STRIPE_BITS)
        if cell_counts.any():
            yield make_batch(
                stripe=np.arange(len(stripes)),
                counts=[zlib.compress(stripe, 1) for stripe in stripes],
            )

    return select_id_and_text(documents).mapInArrow(
        count_shingles, from_arrow_schema(_SHINGLE_STATS_SCHEMA)
    )


def _cell_index(shingles: np.ndarray, num_cells: int) -> np.ndarray:
    return (shingles >> np.uint64(65 - num_cells.bit_length())).view(np.int64)


@dataclass(frozen=True)
class ShingleOrder:
    """Global shingle ordering by grade (log-scaled cell count). The ordering affects performance, not correctness.

    Cells at or above ``common_grade`` are frequent enough that their shingles are assumed shared without checking.
    """

    grades: np.ndarray
    common_grade: int

    @classmethod
    def from_census(cls, stats_df: DataFrame) -> "ShingleOrder":
        def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(lambda: np.zeros(1 << _STRIPE_BITS, np.int64))
            for row in (row for batch in batches for row in batch.to_pylist()):
                totals[row["stripe"]] += np.frombuffer(
                    zlib.decompress(row["counts"]), np.uint32
                )
            if totals:
                yield pa.record_batch(
                    {
                        "stripe": list(totals),
                        "counts": [total.tobytes() for total in totals.values()],
                    }
                )

        stripes_df = stats_df.where(F.col("stripe").isNotNull()).select(
            "stripe", "counts"
        )
        stripe_totals = sorted(
            stripes_df.repartition("stripe")
            .mapInArrow(sum_stripes, stripes_df.schema)
            .collect()
        )
        counts = np.frombuffer(
            b"".join(row["counts"] for row in stripe_totals), np.int64
        )
        noise_floor = np.quantile(counts, 0.05)

        def to_grade(excess):
            return np.minimum(4 * np.log2(1 + np.maximum(excess, 0)), 127).astype(
                np.uint8
            )

        return cls(
            to_grade(counts - noise_floor),
            int(to_grade(256 + 16 * np.sqrt(noise_floor))),
        )

    def prefix(self, shingles: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
        """Return the prefix of a shingle set, encoded as integer tokens that sort in the global order."""
        grades = self.grades[_cell_index(shingles, len(self.grades))].astype(np.int64)
        tokens = grades << _HASH_BITS | shingles.view(np.int64) & (
            (1 << _HASH_BITS) - 1
        )
        max_unmatched = len(tokens) * (100 - similarity.percent) // 100
        return np.sort(tokens)[: max_unmatched + 1 + len(tokens) // _PREFIX_EXTENSION]


def _find_shared_postings(
    documents: DataFrame,
    order: ShingleOrder,
    similarity: SimilarityConfig,
    num_buckets: int,
) -> DataFrame:
    """Return ``doc_id``, ``token`` and prefix ``rank`` for tokens that appear in more than one prefix.

    Postings are packed into arrays and shuffled by token bucket. Common tokens are salted by document to avoid skew.
    """
    get_order = cache_per_worker(
        documents.sparkSession, ShingleOrder, order.grades, order.common_grade
    )
    min_common_token = order.common_grade << _HASH_BITS

    def build_postings(batch: pa.RecordBatch) -> pa.Table:
        prefixes = [
            get_order().prefix(shingles, similarity)
            for shingles in similarity.sets(batch["text"])
        ]
        lengths = list(map(len, prefixes))
        ranks = np.concatenate(
            [np.arange(length, dtype=np.int32) for length in lengths]
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        return pa.table(
            {"doc_id": doc_ids, "token": np.concatenate(prefixes), "rank": ranks}
        )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.concat_tables,
            group_by_size(map(build_postings, split_batches(batches)), BUCKET_POSTINGS),
        ):
            tokens = table["token"].to_numpy()
            bucket_ids = (
                tokens
                + np.where(tokens >= min_common_token, table["doc_id"].to_numpy(), 0)
            ) % num_buckets
            (sorted_batch,) = (
                table.take(np.argsort(bucket_ids, kind="stable"))
                .combine_chunks()
                .to_batches()
            )
            unique_buckets, lengths = np.unique(bucket_ids, return_counts=True)
            list_columns = {
                name: pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths), sorted_batch[name]
                )
                for name in sorted_batch.schema.names
            }
            yield pa.record_batch({"bucket": unique_buckets, **list_columns})

    def filter_shared(packed: pa.Table) -> pa.Table:
        table = pa.table(
            {
                name: pc.list_flatten(packed[name])
                for name in ("doc_id", "token", "rank")
            }
        )
        tokens, inverse, doc_counts = np.unique(
            table["token"].to_numpy(), return_inverse=True, return_counts=True
        )
        return table.filter(((doc_counts > 1) | (tokens >= min_common_token))[inverse])

    return (
        select_id_and_text(documents)
        .mapInArrow(
            bucket_postings,
            "bucket bigint, doc_id array<bigint>, token array<bigint>, rank array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(filter_shared, "doc_id bigint, token bigint, rank int")
    )


def build_candidate_blocks(
    documents: DataFrame,
    stats_df: DataFrame,
    sets_df: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Assign the documents in ``sets_df`` to candidate blocks and materialize the result in ``scratch``.

    ``sets_df`` must be non-empty and have ``doc_id``, ``size`` and ``bytes``. Each output row adds the block's
    ``leader`` and the document's ``reach``: an upper bound on its shingle overlap in any matching pair this block
    is responsible for, i.e. a pair whose first shared shingle has this leader.
    """
    num_shingles = stats_df.agg(F.sum("size")).first()[0]
    estimated_postings = int(
        num_shingles * (1 - similarity.percent / 100 + 1 / _PREFIX_EXTENSION)
    )
    num_buckets = max(
        4 * shuffle_partitions(documents.sparkSession),
        estimated_postings // BUCKET_POSTINGS,
    )
    shared_postings_df = _find_shared_postings(
        documents, ShingleOrder.from_census(stats_df), similarity, num_buckets
    )

    # In a true match, at least this many shared shingles follow the first in both prefixes. This prunes chance overlaps.
    min_following = F.floor(
        F.ceil(F.col("size") * similarity.percent / 100) / _PREFIX_EXTENSION
    )
    doc_window = Window.partitionBy("doc_id")
    # Prefer the most representative document as leader: one whose rarest shingles are still widely shared.
    leader_priority = F.struct(
        F.min("rank").over(doc_window), -F.min("token").over(doc_window), "doc_id"
    )
    with Scratch(documents.sparkSession) as temp_scratch:
        postings_df = temp_scratch.store(
            shared_postings_df.join(sets_df.select("doc_id", "size", "bytes"), "doc_id")
            .withColumn(
                "merit",
                leader_priority.cast(
                    "struct<rank: int, rarity: bigint, doc_id: bigint>"
                ),
            )
            .withColumn(
                "from_last", F.row_number().over(doc_window.orderBy(F.desc("rank")))
            )
            .where(F.col("from_last") > min_following)
            .drop("from_last")
        )
        leaders_df = temp_scratch.store(
            postings_df.groupBy("token")
            .agg(
                F.min("merit")["doc_id"].alias("leader"), F.count("*").alias("holders")
            )
            .where(F.col("holders") > 1)
        )
        return scratch.store(
            salted_lookup(postings_df, leaders_df, "token", "holders")
            .groupBy("leader", "doc_id", "size", "bytes")
            .agg((F.col("size") - F.min("rank")).alias("reach"))
        )
