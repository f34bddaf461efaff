"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated first. The distinct sets are assigned to candidate blocks (``prefix_blocks``),
and blocks are partitioned into tiles of bounded size, each self-joined using a signature tree (``signature_tree``).
A tile links each member only to the smallest member of its connected component, so a large cluster of near
duplicates is never expanded into all of its pairs.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import select_id_and_text, split_batches
from shopsignal.llm.corpus import deduplicate_by_id, exclude_documents
from shopsignal.llm.joins import broadcast_if_small, salted_lookup
from shopsignal.llm.prefix_blocks import build_candidate_blocks, compute_shingle_stats
from shopsignal.llm.shingles import SimilarityConfig
from shopsignal.llm.signature_tree import merge_labels
from shopsignal.operators.graph import connected_components
from shopsignal.storage import Scratch, store

SLICE_DOCUMENTS = 256
SLICE_BYTES = 2**21


def _slice_count(documents: Column, text_bytes: Column) -> Column:
    """Return the number of slices needed for two slices to fit in one task, given document and byte counts."""
    return F.least(
        documents,
        F.ceil(F.greatest(documents / SLICE_DOCUMENTS, text_bytes / SLICE_BYTES)),
    )


def _assign_slice(slice_count_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id", F.lit(seed)), slice_count_col)


def _link_tiles(
    members: DataFrame, tile_ids: Column, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate members to their ``tile_ids``, self-join each tile and return ``source``/``target`` label edges.

    ``members`` must be materialized. Text is shuffled instead of hashed shingles because it is about half the size.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles
            for batch in split_batches(tile.to_batches())
            for shingles in similarity.sets(batch["text"])
        ]
        labels = tile["label"].to_numpy()
        merged_labels = merge_labels(
            shingle_sets, labels, tile["reach"].to_numpy(), similarity
        )
        return pa.table({"source": labels, "target": merged_labels}).filter(
            pc.field("source") != pc.field("target")
        )

    return (
        texts.join(broadcast_if_small(members), "doc_id")
        .select("leader", F.explode(tile_ids).alias("tile"), "label", "reach", "text")
        .groupBy("leader", "tile")
        .applyInArrow(join_tile, "source bigint, target bigint")
    )


def _find_links_within_slices(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all links in single-slice blocks, and a subset of the links in larger blocks in linear time.

    In larger blocks, each member is assigned to two random slices and the leader to every slice, which connects
    nearly all members of a dense cluster.
    """
    tile_ids = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), F.col("slices") - 1)
    ).otherwise(
        F.array_distinct(
            F.array(_assign_slice("slices", 0), _assign_slice("slices", 1))
        )
    )
    return _link_tiles(
        members.withColumn("label", F.col("doc_id")), tile_ids, texts, similarity
    )


def _find_cross_slice_links(
    labelled_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find the links missed by the within-slice pass.

    Each slice of members outside a block's largest component is compared with every slice of that block.
    """
    largest_component = F.max(F.struct("members", "bytes", "label"))
    residual_slice_count = _slice_count(
        F.sum("members") - largest_component["members"],
        F.sum("bytes") - largest_component["bytes"],
    )
    block_stats = scratch.store(
        labelled_members.groupBy("leader", "label")
        .agg(F.count("*").alias("members"), F.sum("bytes").alias("bytes"))
        .groupBy("leader")
        .agg(
            F.sum("members").alias("total"),
            largest_component["label"].alias("main"),
            residual_slice_count.alias("stray_slices"),
        )
        .filter(F.col("stray_slices") > 0)
    )
    # The tiles form a grid, with a row per slice of members outside the largest component
    # and a column per slice of all members.
    grid_width = F.col("slices")
    row_start = _assign_slice("stray_slices", 2) * grid_width
    column_tiles = F.sequence(
        _assign_slice("slices", 3), F.col("stray_slices") * grid_width - 1, grid_width
    )
    row_tiles = F.sequence(row_start, row_start + grid_width - 1)
    tile_ids = F.when(F.col("label") == F.col("main"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    return _link_tiles(
        scratch.store(salted_lookup(labelled_members, block_stats, "leader", "total")),
        tile_ids,
        texts,
        similarity,
    )


def _find_components(
    documents: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return ``node`` and ``component`` for every block member connected to a member with a smaller id."""
    block_stats = scratch.store(
        members.groupBy("leader").agg(
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            _slice_count(F.count("*"), F.sum("bytes")).alias("slices"),
        )
    )
    members = scratch.store(
        salted_lookup(members, block_stats, "leader", "members")
        .filter(similarity.suffices(F.col("reach"), F.col("size"), F.col("smallest")))
        .select("leader", "doc_id", "bytes", "reach", "slices")
    )
    candidate_documents = select_id_and_text(documents).join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    texts = scratch.store(candidate_documents)
    components = connected_components(
        _find_links_within_slices(members, texts, similarity)
    )

    multi_slice_members = members.filter(F.col("slices") > 1)
    if multi_slice_members.isEmpty():
        return components
    labelled_members = multi_slice_members.join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    )
    labelled_members = scratch.store(
        labelled_members.withColumn("label", F.coalesce("label", "doc_id"))
    )
    cross_slice_links = scratch.store(
        _find_cross_slice_links(labelled_members, texts, similarity, scratch)
    )
    return (
        components
        if cross_slice_links.isEmpty()
        else connected_components(cross_slice_links.union(components))
    )


def _find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    documents = documents.select("doc_id", "text")
    with Scratch(documents.sparkSession) as scratch:
        shingle_stats = scratch.store(compute_shingle_stats(documents, similarity))
        nonempty_documents = shingle_stats.filter(F.col("size") > 0).select(
            "doc_id", "size", "bytes", "set_digest"
        )
        empty_documents = shingle_stats.filter(F.col("size") == 0).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("doc_id").alias("component_id"),
        )
        if nonempty_documents.isEmpty():
            return store(empty_documents)
        distinct_sets = scratch.store(
            nonempty_documents.groupBy("set_digest", "size").agg(
                F.min("doc_id").alias("doc_id"),
                F.min_by("bytes", "doc_id").alias("bytes"),
                F.count("*").alias("copies"),
            )
        )
        members = build_candidate_blocks(
            documents, shingle_stats, distinct_sets, similarity, scratch
        )
        components = _find_components(documents, members, similarity, scratch)
        set_components = distinct_sets.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        ).select(
            "set_digest",
            "copies",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        document_components = salted_lookup(
            nonempty_documents, scratch.store(set_components), "set_digest", "copies"
        )
        return store(
            empty_documents.union(
                document_components.select("doc_id", "size", "component_id")
            )
        )


def find_near_copies(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The join has no false negatives; shingles are compared as 64-bit hashes. Null, empty or whitespace-only text has
    no shingles and matches nothing. Rows with a null id are dropped, and the rest are deduplicated by id (see
    ``deduplicate_by_id``).
    """
    return _find_near_duplicates(deduplicate_by_id(documents), similarity)


def drop_near_copies(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_copies`` component, preserving all columns."""
    documents = deduplicate_by_id(documents)
    components = _find_near_duplicates(documents, similarity)
    return exclude_documents(
        documents, components.filter(F.col("doc_id") != F.col("component_id"))
    )
